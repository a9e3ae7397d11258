"""Test BPE encoding and decoding against the tokenizers library, and merge trees against a naive reference."""

import json
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text, rows
from tillcast.llm.arrays import sizes_to_offsets
from tillcast.llm.bpe import Vocabulary, decode, encode
from tillcast.llm.merge_trees import MergeRules

FRAGMENTS = [
    *" \t\n  　\x85\x1c'.!1²İẞΣς字😀́ͅ가",
    *"  | a|The|'s|'LL|don't|ΟΔΟΣ|<|endoftext|>".split("|"),
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def pair(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return Vocabulary(path), Tokenizer.from_file(path)


def assert_matches_tokenizers(pair, texts: list[str]) -> None:
    vocabulary, tokenizer = pair
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert [
        text
        for text, actual_ids, expected_ids in zip(
            texts, ids.to_pylist(), expected, strict=True
        )
        if actual_ids != expected_ids
    ] == []
    assert vocabulary.decode(ids).to_pylist() == tokenizer.decode_batch(
        expected, skip_special_tokens=False
    )


def test_matches_tokenizers_on_random_edge_case_fragments(pair):
    rng = random.Random(1)
    assert_matches_tokenizers(
        pair,
        ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(3000)],
    )


def test_matches_tokenizers_across_unicode_planes(pair):
    code_points = [
        *range(0x600),
        *range(0x600, 0xD800, 13),
        *range(0xE000, 0x20000, 17),
        0x10FFFF,
    ]
    assert_matches_tokenizers(
        pair, [f"a{chr(n)}b  {chr(n)} !{chr(n)}́" for n in code_points]
    )


def test_matches_tokenizers_on_long_and_empty_inputs(pair):
    assert_matches_tokenizers(
        pair,
        ["a" * 20_001, generate_text(3, 3000).replace(" ", ""), "!" * 4096, " " * 999],
    )
    assert_matches_tokenizers(pair, [])
    assert_matches_tokenizers(pair, ["", " "])


@pytest.mark.parametrize("pieces", [5, 2000])
def test_merges_leftmost_lowest_rank_pair_first(pieces):
    merges = [(3, 0, 6), (0, 0, 2), (0, 1, 3), (2, 2, 4), (1, 0, 5), (4, 1, 7)]
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(merges)}

    def reference_merge(symbols: list[int]) -> list[int]:
        while candidates := [
            (ranks[pair], i)
            for i, pair in enumerate(zip(symbols, symbols[1:]))
            if pair in ranks
        ]:
            rank, i = min(candidates)
            symbols = [*symbols[:i], merges[rank][2], *symbols[i + 2 :]]
        return symbols

    rng = random.Random(pieces)
    words = [rng.choices([0, 0, 1], k=rng.randrange(35)) for _ in range(pieces)]
    merged, offsets = MergeRules(merges).apply(
        np.array(sum(words, [])), sizes_to_offsets(list(map(len, words)))
    )
    assert [part.tolist() for part in np.split(merged, offsets[1:-1])] == list(
        map(reference_merge, words)
    )


def test_round_trip_on_spark(spark, pair):
    vocabulary, tokenizer = pair
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 500),
        generate_text(1, 500),
        "a<|endoftext|>b",
    ]
    for text, row in zip(
        texts,
        rows(decode(encode(make_documents(spark, texts), vocabulary), vocabulary)),
        strict=True,
    ):
        assert row["text"] == text
        assert (
            row["token_ids"]
            == tokenizer.encode(text or "", add_special_tokens=False).ids
        )
        assert row["decoded"] == tokenizer.decode(
            row["token_ids"], skip_special_tokens=False
        )
        assert row["decoded"] == (text or "") or not vocabulary.restores_bytes


def test_null_and_unknown_ids_are_skipped(pair):
    vocabulary, tokenizer = pair
    decoded = vocabulary.decode(
        pa.array([None, [], [70, None, -4, 10**6, 160]], pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == ["", "", tokenizer.decode([70, 160])]


def test_rejects_unsupported_tokenizer_config(pair, tmp_path):
    (tmp_path / "other.json").write_text(
        json.dumps(json.loads(pair[1].to_str()) | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="supported"):
        Vocabulary(str(tmp_path / "other.json"))
