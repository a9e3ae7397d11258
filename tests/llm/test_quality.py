"""Test repetition metrics against a Python reference, and the likelihood ratio on synthetic low-quality text."""

import math
import random
from collections import Counter

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text, rows, split
from tillcast.llm.quality import (
    METRIC_COLUMNS,
    LikelihoodRatio,
    fit_likelihood_ratio,
    evaluate_quality,
)


def reference_metrics(text: str | None) -> list[int]:
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def test_metrics_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "é# ", "<c>\t", "\n", "\r\n", " ", "a b a b a "]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000) + " " + generate_text(1, 90),
        "a b c d e f a b c d",
        "ab c d e f a bc d e f",
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    for text, row in zip(
        texts,
        rows(evaluate_quality(make_documents(spark, texts), LikelihoodRatio([0, 0]))),
        strict=True,
    ):
        n_words, *_, n_repeat_words = expected = reference_metrics(text)
        assert [row[name] for name in METRIC_COLUMNS] == expected
        assert (
            row["base_failed"]
            == (n_words < 10 or 100 * n_repeat_words > 20 * n_words)
            != row["kept"]
        )
        assert row["score"] == 0


def test_scores_are_mean_multinomial_log_likelihood_ratios(spark):
    def extract_features(text: str | None) -> list[tuple]:
        words = split(text)
        return (
            [(0, w) for w in words]
            + list(zip(words, [*words[1:], None]))
            + [(2, w[-2:]) for w in words]
        )

    texts = ["good words here", "good good text", "BAD!! words BAD!!", None]
    trusted_counts = Counter(extract_features(texts[0]) + extract_features(texts[1]))
    raw_counts = Counter(sum(map(extract_features, texts), []))
    trusted_fraction = trusted_counts.total() / raw_counts.total()
    docs = make_documents(spark, texts)
    model = fit_likelihood_ratio(
        docs, make_documents(spark, [""] * 4, doc_id=[0, 1, 1, None]), smoothing=1
    )
    for text, row in zip(texts, rows(evaluate_quality(docs, model))):
        log_ratios = [
            math.log(
                (trusted_counts[feature] + 1)
                / (raw_counts[feature] * trusted_fraction + 1)
            )
            for feature in extract_features(text)
        ]
        assert row["score"] == pytest.approx(
            sum(log_ratios) / max(len(log_ratios), 1), abs=1e-3
        )


def test_rejects_noisy_text_and_keeps_unlabelled_clean_text(spark):
    clean_texts = [generate_text(n, 300) for n in range(150)]
    noisy_texts = [
        generate_text(n, 300).replace(" ", separator)
        for n in range(150, 165)
        for separator in (" | ", "$$$ ")
    ]
    docs = make_documents(spark, clean_texts + noisy_texts)
    actual = rows(
        evaluate_quality(docs, fit_likelihood_ratio(docs, docs.filter("doc_id < 60")))
    )
    assert not any(row["base_failed"] for row in actual)
    assert [row["kept"] for row in actual] == [True] * len(clean_texts) + [False] * len(
        noisy_texts
    )


def test_preserves_duplicates_and_applies_only_base_rules_without_trusted_docs(spark):
    docs = make_documents(
        spark,
        [generate_text(1, 20)] * 5 + [None] * 2,
        doc_id=[1, 1, 1, None, None, 2, 2],
    )
    actual = rows(evaluate_quality(docs, fit_likelihood_ratio(docs, docs.limit(0))))
    expected = [(1, True, 0)] * 3 + [(2, False, 0)] * 2 + [(None, True, 0)] * 2
    assert [(row["doc_id"], row["kept"], row["score"]) for row in actual] == expected
