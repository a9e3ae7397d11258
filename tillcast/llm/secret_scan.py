"""Detect credentials in text using regex rules and formats learned from labelled examples.

A probabilistic automaton is fitted for each credential kind, plus a background automaton for the
corpus's ordinary long tokens. Every long token is then scored, and is flagged as a secret if it is
much more likely under some format than under both the background model and a uniform baseline.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, inline

from tillcast.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    to_struct_array,
    strings_from_buffers,
)
from tillcast.llm.automata import Automaton, code_lengths, infer_automaton
from tillcast.llm.frames import map_texts, temp_column_name
from tillcast.llm.sampling import sample_by_label, sample_values
from tillcast.llm.words import Words
from tillcast.sources.scratch import checkpoint

# Regex rules by kind: (pattern whose last group captures the secret, minimum length of that group).
RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
LEARNED_KIND = "format"
TOKEN_BYTES = np.array(
    [bool(re.fullmatch(rb"[A-Za-z0-9+/_-]", bytes([byte]))) for byte in range(256)]
)
MIN_TOKEN_LENGTH = 12
MAX_EXAMPLE_LENGTH = 256
BASELINE_BITS_PER_CHAR = 7
SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "evidence": pa.float64(),
        "match_start": pa.int64(),
    }
)
SECRETS_SCHEMA = "secrets array<struct<kind: string, start: long, end: long, evidence: double, match_start: long>>"

Span = tuple[str, int, int, float | None, int]


@dataclass(frozen=True)
class SecretFormats:
    """Automata for each credential kind and for ordinary tokens, with a detection threshold in bits."""

    formats: dict[str, Automaton]
    ordinary: Automaton
    min_evidence: float

    def evidence(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's log2 likelihood ratio of the best credential format to the best background model."""
        bits = code_lengths([self.ordinary, *self.formats.values()], tokens)
        background_bits = np.minimum(
            bits[:, 0],
            BASELINE_BITS_PER_CHAR * (pc.binary_length(tokens).to_numpy() + 1),
        )
        return background_bits - bits[:, 1:].min(axis=1, initial=np.inf)

    def find(self, texts: pa.Array) -> list[list[Span]]:
        """Return the secret spans in each text, sorted by start offset and then by rule order."""
        spans_by_text = _find_rule_spans(texts)
        words, token_ids, tokens = _find_candidate_tokens(texts)
        evidence = self.evidence(tokens)
        hits = np.flatnonzero(evidence >= self.min_evidence)
        text_ids = np.searchsorted(words.offsets, token_ids[hits], side="right") - 1
        starts, ends = (
            words.code_points(pos[token_ids[hits]], text_ids).tolist()
            for pos in (words.starts, words.ends)
        )
        rule_spans = {
            (text_id, start, end)
            for text_id, spans in enumerate(spans_by_text)
            for _, start, end, *_ in spans
        }
        for text_id, start, end, bits in zip(
            text_ids.tolist(), starts, ends, evidence[hits].tolist()
        ):
            if (text_id, start, end) not in rule_spans:
                spans_by_text[text_id].append((LEARNED_KIND, start, end, bits, start))
        return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_text]


def extract_rule_credentials(docs: DataFrame, text: str = "text") -> DataFrame:
    """Return the ``kind`` and ``value`` of every regex rule match, as training data for ``learn_formats``."""

    def match_rules(texts: pa.Array) -> pa.StructArray:
        credentials = [
            [(kind, content[start:end]) for kind, start, end, *_ in spans]
            for spans, content in zip(_find_rule_spans(texts), texts.to_pylist())
        ]
        return to_struct_array(
            found=pa.array(
                credentials,
                pa.list_(pa.struct({"kind": pa.string(), "value": pa.string()})),
            )
        )

    matches = map_texts(
        docs.select(text),
        text,
        match_rules,
        "found array<struct<kind: string, value: string>>",
    )
    return matches.select(inline("found"))


def learn_formats(
    credentials: DataFrame,
    docs: DataFrame,
    examples_per_kind: int = 1000,
    max_background_docs: int = 1000,
    max_background_tokens: int = 10_000,
    min_evidence: float = 16,
    text: str = "text",
) -> SecretFormats:
    """Fit one automaton per ``kind`` in ``credentials``, and a background automaton on tokens from ``docs``.

    The fit uses bounded samples: ``examples_per_kind`` distinct values of up to 256 characters, and
    ``max_background_tokens`` from ``max_background_docs`` texts. Null kinds and values are skipped.
    If ``credentials`` is empty, no formats are learned and only the regex rules apply.
    """
    valid = checkpoint(
        credentials.select("kind", "value").filter(
            F.length("value").between(1, MAX_EXAMPLE_LENGTH)
        )
    )
    examples = sample_by_label(valid, col("kind"), col("value"), examples_per_kind)

    texts = pa.array(sample_values(docs, col(text), max_background_docs), pa.string())
    redacted_texts = [
        _redact(content, spans, " ")
        for content, spans in zip(texts.to_pylist(), _find_rule_spans(texts))
    ]
    tokens = _find_candidate_tokens(pa.array(redacted_texts, pa.string()))[2].unique()
    tokens = tokens.filter(pc.less_equal(pc.binary_length(tokens), MAX_EXAMPLE_LENGTH))
    background = infer_automaton(
        tokens[:: len(tokens) // max_background_tokens + 1].to_pylist()
    )
    return SecretFormats(
        {kind: infer_automaton(values) for kind, values in examples.items()},
        background,
        min_evidence,
    )


def find_secrets(
    docs: DataFrame, formats: SecretFormats, text: str = "text"
) -> DataFrame:
    """Scan each full text and add ``secrets``: kind, start and exclusive end in code points, and evidence.

    The regex rules produce the kinds ``assign`` (the assigned value), ``access`` and ``hex``; matches
    are leftmost and non-overlapping within a kind. Learned formats add the kind ``format`` for tokens
    of at least twelve characters that contain a letter and were not already reported by a rule.
    Null texts have no secrets. ``match_start`` is the offset of the full match: the key name for an
    assignment, otherwise the same as ``start``.
    """

    def scan_secrets(texts: pa.Array) -> pa.StructArray:
        return to_struct_array(
            secrets=pa.array(formats.find(texts), pa.list_(SPAN_TYPE))
        )

    return map_texts(docs, text, scan_secrets, SECRETS_SCHEMA)


def redact_secrets(
    docs: DataFrame,
    formats: SecretFormats,
    mask: str = "[REDACTED]",
    text: str = "text",
    length: str | None = None,
) -> DataFrame:
    """Replace the spans detected by ``find_secrets`` with ``mask``, merging overlapping spans.

    If ``length`` names a column, it is updated to the new character count. Rows without secrets are unchanged.
    """
    redacted_col = temp_column_name()

    def mask_secrets(texts: pa.Array) -> pa.StructArray:
        texts_with_spans = zip(texts, formats.find(texts))
        redacted_texts = [
            _redact(content.as_py(), spans, mask) if spans else None
            for content, spans in texts_with_spans
        ]
        return to_struct_array(**{redacted_col: pa.array(redacted_texts, pa.string())})

    updates = {text: coalesce(redacted_col, text)} | (
        {length: coalesce(F.length(redacted_col), length)} if length else {}
    )
    return (
        map_texts(docs, text, mask_secrets, f"{redacted_col} string")
        .withColumns(updates)
        .drop(redacted_col)
    )


def _find_rule_spans(texts: pa.Array) -> list[list[Span]]:
    """Return each text's rule matches. Prefilter with Arrow's linear-time matcher, since few texts match."""
    spans_by_text: list[list[Span]] = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in RULES.items():
        regex = re.compile(pattern, re.ASCII)
        for i in np.flatnonzero(pc.match_substring_regex(texts, pattern)):
            spans = (
                (match.start(), *match.span(regex.groups))
                for match in regex.finditer(texts[i].as_py())
            )
            spans_by_text[i] += [
                (kind, start, end, None, match_start)
                for match_start, start, end in spans
                if end - start >= min_length
            ]
    return spans_by_text


def _find_candidate_tokens(texts: pa.Array) -> tuple[Words, np.ndarray, pa.Array]:
    """Return all tokens, along with the indices and strings of those that could be secrets."""
    words = Words(texts, TOKEN_BYTES)
    token_ids = np.flatnonzero(words.ends - words.starts >= MIN_TOKEN_LENGTH)
    sizes = words.ends[token_ids] - words.starts[token_ids]
    tokens = strings_from_buffers(
        words.data[concat_ranges(words.starts[token_ids], sizes)],
        sizes_to_offsets(sizes),
    )
    with_letters = np.flatnonzero(pc.match_substring_regex(tokens, "[A-Za-z]"))
    return words, token_ids[with_letters], tokens.take(with_letters)


def _redact(text: str, spans: list[Span], mask: str) -> str:
    parts, cursor = [], 0
    for _, start, end, *_ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
