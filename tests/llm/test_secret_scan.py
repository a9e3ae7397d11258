"""Test detection rules against reference regexes, and learned formats on unseen values. All credentials are fake."""

import hashlib
import itertools
import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text, rows
from tillcast.llm.automata import code_lengths, infer_automaton
from tillcast.llm.queries import secret_spans
from tillcast.llm.secret_scan import (
    find_secrets,
    learn_formats,
    redact_secrets,
    extract_rule_credentials,
)

HEX = "0123456789abcdef"
REFERENCE_RULES = [
    (
        "assign",
        r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def make_fake_secret(
    seed: int,
    prefix: str = "demo_",
    alphabet: str = string.ascii_letters + string.digits,
) -> str:
    return prefix + "".join(random.Random(seed).choices(alphabet, k=20))


def compounds(seed: int) -> str:
    return " ".join(
        generate_text(100 * seed + n, 4).replace(" ", "") for n in range(40)
    )


@pytest.fixture(scope="module")
def formats(spark):
    examples = [("demo", make_fake_secret(n)) for n in range(300)] + [
        ("key", make_fake_secret(n, "", HEX)) for n in range(300)
    ]
    credentials = spark.createDataFrame(
        [*examples, (None, "x"), ("demo", None)], "kind string, value string"
    )
    return learn_formats(
        credentials, make_documents(spark, [None, *map(compounds, range(40))])
    )


def test_state_merging_recovers_loop():
    rng = np.random.default_rng(0)
    automaton = infer_automaton(
        "x" + "ab" * (count - 1) + "c" for count in rng.geometric(0.5, 3000)
    )
    assert len(automaton.targets) == 4 + 1
    bits = code_lengths(
        [automaton], pa.array(["xc", "xabc", "x" + "ab" * 40 + "c", "xbac", ""])
    )[:, 0]
    assert bits[:3] == pytest.approx([1, 2, 41], rel=0.06) and (bits[3:] > 9).all()


def test_probabilities_sum_to_one_in_every_state(formats):
    for automaton in [*formats.formats.values(), formats.ordinary, infer_automaton([])]:
        assert np.exp2(-automaton.bits).sum(axis=1) == pytest.approx(1)


def test_rule_spans_match_reference_regexes(spark, formats):
    rng = random.Random(1)
    fragments = ["token", "Secret", "API_KEY", "toKen", "=", " : ", '"', " ", "é😀"]
    fragments += ["AKIA", "ABCDEFG8", "0123456789ab", "x"]
    texts = [
        *EDGE_CASE_TEXTS,
        "secret=token : abcdefg",
        *("".join(rng.choices(fragments, k=40)) for _ in range(1500)),
    ]
    seen_kinds = set()
    for text, row in zip(
        texts, rows(find_secrets(make_documents(spark, texts), formats)), strict=True
    ):
        expected = [
            (kind, *match.span(group))
            for kind, pattern, group, min_length in REFERENCE_RULES
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        ]
        expected.sort(key=lambda span: span[1])
        assert [
            (s["kind"], s["start"], s["end"])
            for s in row["secrets"]
            if s["kind"] != "format"
        ] == expected
        seen_kinds.update(kind for kind, *_ in expected)
    assert seen_kinds == {"assign", "access", "hex"}


def test_learned_formats_detect_unseen_credentials_and_ignore_words_and_numbers(
    spark, formats
):
    secrets = [make_fake_secret(n) for n in range(1000, 1030)] + [
        make_fake_secret(n, "", HEX) for n in range(1000, 1030)
    ]
    texts = [
        f"é {compounds(50 + n)} 4000123412341234 ({secret}). end"
        for n, secret in enumerate(secrets)
    ]
    texts[0] = generate_text(1, 50_000) + " " + texts[0]
    for text, secret, row in zip(
        texts, secrets, rows(find_secrets(make_documents(spark, texts), formats))
    ):
        assert [
            (span["kind"], text[span["start"] : span["end"]]) for span in row["secrets"]
        ] == [("format", secret)]


def test_redaction_masks_overlapping_spans_once(spark, formats):
    texts = [
        None,
        "",
        "plain",
        f'ü token = "{"ab12" * 10}" and {make_fake_secret(5000)}',
    ]
    actual = rows(
        redact_secrets(
            make_documents(spark, texts, n_chars=[None, 0, 99, 1]),
            formats,
            "#",
            length="n_chars",
        )
    )
    expected = [(None, None), ("", 0), ("plain", 99), ('ü token = "#" and #', 19)]
    assert [(row["text"], row["n_chars"]) for row in actual] == expected


def test_rules_label_credentials_and_work_without_formats(spark):
    docs = make_documents(spark, [None, f"passwd: hunter22 {make_fake_secret(1)}"])
    assert extract_rule_credentials(docs).collect() == [("assign", "hunter22")]
    empty_formats = learn_formats(
        extract_rule_credentials(docs.limit(0)), docs.limit(0)
    )
    spans = itertools.chain(
        *(row["secrets"] for row in rows(find_secrets(docs, empty_formats)))
    )
    assert [span["kind"] for span in spans] == ["assign"]


def test_secret_spans_are_full_matches_sorted_by_start_offset(spark, tmp_path):
    # These credentials are fake test values.
    expected_spans = {
        f'é😀 token = "{"ab12" * 6}"': "assign:3:36,hex:12:36",
        f"API_KEY:AKIA{'Z' * 16}": "assign:0:28,access:8:28",
        "passwd=short": "",
        None: "",
    }
    make_documents(spark, list(expected_spans)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = rows(secret_spans(spark, str(tmp_path)))
    for row, spans in zip(actual, expected_spans.values(), strict=True):
        assert (row["spans"], row["base_sha256"]) == (
            spans,
            hashlib.sha256(spans.encode()).hexdigest(),
        )
