"""Byte-pair encoding and decoding of whole texts with a given vocabulary.

Token ids match the ``tokenizers`` library without added special tokens, truncation or padding.
Merges are applied by this package using segment trees. Words and pre-tokens are deduplicated within
each batch, so each is split or merged only once. No shuffle is required.
"""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tillcast.llm.arrays import (
    distinct,
    to_list_array,
    sizes_to_offsets,
    to_struct_array,
    strings_to_buffers,
    strings_from_buffers,
)
from tillcast.llm.frames import map_texts, configure_workers
from tillcast.llm.merge_trees import GAP, MergeRules

# Pre-tokenization patterns for the two supported tokenizer families: with and without the leading space.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# UTF-8 lead bytes of non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
# Prefix that marks special tokens. It is unambiguous because no regular pre-token has text after a newline.
SPECIAL_TOKEN_MARKER = "\n"


class Vocabulary:
    """A byte-level BPE vocabulary loaded from a ``tokenizers`` JSON file, with an optional end-of-word suffix."""

    def __init__(self, path: str):
        content = Path(path).read_text(encoding="utf-8")
        config = json.loads(content)
        tokenizer = tokenizers.Tokenizer.from_str(content)
        model = config["model"]
        vocab = config["model"]["vocab"]
        self.pattern = regex.compile(_get_split_pattern(config))
        self.normalizer = tokenizer.normalizer
        self.pre_tokenizer = tokenizer.pre_tokenizer

        self.specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self.specials, key=len, reverse=True)
        self.special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

        alphabet = _byte_alphabet()
        word_suffix = model["end_of_word_suffix"] or ""
        self.byte_of = {char: byte for byte, char in enumerate(alphabet)}
        self.inner_ids = np.array([vocab.get(char, GAP) for char in alphabet], np.int32)
        self.final_ids = np.array(
            [vocab.get(char + word_suffix, GAP) for char in alphabet], np.int32
        )
        if min(self.inner_ids.min(), self.final_ids.min()) == GAP:
            raise ValueError("the vocabulary lacks a token for some byte")
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.rules = MergeRules(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in merges]
        )

        self.restores_bytes = config["decoder"] is not None
        id_to_bytes = {
            n: self._bytes(token) if self.restores_bytes else token.encode()
            for token, n in vocab.items()
        }
        id_to_bytes |= {n: token.encode() for token, n in self.specials.items()}
        self.spellings = pa.array(
            [id_to_bytes.get(n) for n in range(max(id_to_bytes) + 2)], pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        words, word_offsets = _split_at_spaces(texts)
        words, word_indices = distinct(words)
        pretokens_by_word = self._split(words)
        pretokens, pretoken_indices = distinct(pretokens_by_word.values)
        ids_by_word = _concat_lists_by_group(
            self._merge(pretokens),
            pretoken_indices,
            pretokens_by_word.offsets.to_numpy(),
        )
        return _concat_lists_by_group(ids_by_word, word_indices, word_offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. If no decoder is configured, join the tokens with spaces."""
        unknown_id = len(self.spellings) - 1
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self.spellings.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                sizes_to_offsets(np.asarray(tokens.is_valid()))[offsets],
            )
        if not self.restores_bytes:
            return pc.binary_join(to_list_array(tokens, offsets), b" ").view(
                pa.string()
            )
        joined = pc.binary_join(to_list_array(tokens, offsets), b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _split(self, words: pa.Array) -> pa.ListArray:
        """Split each word into pre-tokens, the units within which BPE merges apply.

        Latin letters take a fast path, since all Unicode versions agree on them and none compose. Other words
        fall back to ``tokenizers`` for normalization and splitting, as its Unicode tables differ from Python's.
        """
        fallback_pattern = "|".join(
            [r"[^\x{0}-\x{293}]", *(rf"\Q{token}\E" for token in self.specials)]
        )
        normalized = (
            pc.utf8_lower(pc.replace_substring(words, "İ", "İ".lower()))
            if self.normalizer
            else words
        )
        pretokens = list(map(self.pattern.findall, np.asarray(normalized)))
        for index in np.flatnonzero(pc.match_substring_regex(words, fallback_pattern)):
            pretokens[index] = self._split_unusual(words[index].as_py())
        return pa.array(pretokens, pa.list_(pa.string()))

    def _split_unusual(self, word: str) -> list[str]:
        pretokens = []
        for index, part in enumerate(self.special.split(word)):
            if index % 2:
                pretokens.append(SPECIAL_TOKEN_MARKER + part)
            elif part := (
                self.normalizer.normalize_str(part) if self.normalizer else part
            ):
                pretokens += [
                    self._bytes(pretoken).decode()
                    for pretoken, _ in self.pre_tokenizer.pre_tokenize_str(part)
                ]
        return pretokens

    def _merge(self, pretokens: pa.Array) -> pa.ListArray:
        data, offsets = strings_to_buffers(pretokens)
        symbols = self.inner_ids[data]
        last_positions = offsets[1:] - 1
        symbols[last_positions] = self.final_ids[data[last_positions]]
        for token, token_id in self.specials.items():
            if (
                index := pc.index(pretokens, SPECIAL_TOKEN_MARKER + token).as_py()
            ) >= 0:
                (
                    symbols[offsets[index] : last_positions[index]],
                    symbols[last_positions[index]],
                ) = (GAP, token_id)
        ids, offsets = self.rules.apply(symbols, offsets)
        return to_list_array(pa.array(ids), offsets)

    def _bytes(self, token: str) -> bytes:
        return bytes(map(self.byte_of.__getitem__, token))


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column encoding each full text. Null or empty text produces an empty array.

    A special token that appears literally in the text is encoded as that token.
    """

    def bpe_encode(texts: pa.Array) -> pa.StructArray:
        return to_struct_array(token_ids=vocabulary.encode(texts))

    return map_texts(docs, text_col, bpe_encode, "token_ids array<int>")


def decode(
    docs: DataFrame, vocabulary: Vocabulary, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` text column, keeping special tokens. Null and unknown ids are skipped; no ids decode to ''."""
    configure_workers(docs.sparkSession)

    @arrow_udf("string")
    def bpe_decode(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    return docs.withColumn("decoded", bpe_decode(token_ids_col))


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Run ``encode`` followed by ``decode``, using one Python worker per task instead of two."""

    def bpe_round_trip(texts: pa.Array) -> pa.StructArray:
        ids = vocabulary.encode(texts)
        return to_struct_array(token_ids=ids, decoded=vocabulary.decode(ids))

    return map_texts(
        docs, text_col, bpe_round_trip, "token_ids array<int>, decoded string"
    )


def _get_split_pattern(config: dict) -> str:
    """Validate that the tokenizer config is supported and return its pre-tokenization pattern."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    *split_steps, last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
        and not any(
            " " in token["content"] or token["content"].isspace()
            for token in config["added_tokens"]
        )
        and (config["decoder"] or last_step).get("type")
        == last_step.get("type")
        == "ByteLevel"
        and not last_step["add_prefix_space"]
    ):
        if not split_steps and last_step["use_regex"] and not config["normalizer"]:
            return BYTE_LEVEL_PATTERN
        word_split_step = {
            "type": "Split",
            "pattern": {"Regex": WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        }
        normalizers = (config["normalizer"] or {}).get("normalizers")
        if (
            split_steps == [word_split_step]
            and not last_step["use_regex"]
            and normalizers == WORD_NORMALIZERS
        ):
            return WORD_PATTERN
    raise ValueError(
        "only plain byte-level BPE and lower-case BPE with word ends are supported"
    )


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if printable and not a space, else the next unused one from U+0100."""
    substitutes = iter(range(256, 512))
    return [
        chr(byte if byte > 32 and chr(byte).isprintable() else next(substitutes))
        for byte in range(256)
    ]


def _split_at_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space not followed by whitespace. Return the parts and each text's offset into them.

    No pre-token crosses these boundaries, so the parts can be encoded independently.
    """
    data, text_offsets = strings_to_buffers(texts)
    is_non_whitespace = np.arange(256) > 0x20
    is_non_whitespace[UNICODE_SPACE_LEAD_BYTES] = False
    space_positions = np.flatnonzero(data[:-1] == 0x20)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_positions[is_non_whitespace[data[space_positions + 1]]]] = (
        is_boundary[text_offsets]
    ) = True
    boundaries = np.flatnonzero(is_boundary)
    return strings_from_buffers(data, boundaries), np.searchsorted(
        boundaries, text_offsets
    )


def _concat_lists_by_group(
    lists: pa.ListArray, indices: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Gather the lists at ``indices`` and concatenate them within each group defined by ``offsets``."""
    gathered = lists.take(indices)
    return to_list_array(gathered.values, gathered.offsets.to_numpy()[offsets])
