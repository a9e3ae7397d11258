"""Test the non-negative risk estimator and accuracy on unseen texts. Nonsense words stand in for insults."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.corpus import make_documents, generate_text, rows
from tillcast.llm.sampling import sample_by_label
from tillcast.llm.toxicity import (
    FALSE_NEGATIVE_COST,
    drop_toxic,
    non_negative_risk,
    score_toxicity,
    train_toxicity,
)


def make_text(seed: int, is_toxic: bool, num_words: int | None = None) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, num_words or rng.randint(10, 300)).split()
    for _ in range(is_toxic * (3 + len(words) // 60)):
        insult = rng.choice(
            ["Zorp!", "glubber", "snarf" + rng.choice("abcdefghijklmnop")]
        )
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on a corpus where a fifth of the texts are toxic and only a third of those are labeled."""
    docs = make_documents(
        spark, [make_text(n, n % 5 == 0) for n in range(900)] + [None]
    )
    positive_ids = [*range(0, 901, 15), 0, None, 5555]
    return train_toxicity(
        docs,
        make_documents(spark, [None] * len(positive_ids), doc_id=positive_ids),
        prior=0.2,
    )


def test_classifies_unseen_texts(spark, model):
    texts = [make_text(n, n % 2) for n in range(2000, 2200)] + [
        make_text(1, False, 40_000),
        make_text(1, True, 40_000),
    ]
    scored = rows(score_toxicity(make_documents(spark, texts), model))
    assert [row["score"] >= 0.7 for row in scored] == [False, True] * 101


def test_empty_texts_score_low_and_are_not_dropped(spark, model):
    docs = make_documents(spark, [None, "", make_text(1, True), "ka", "ka"]).withColumn(
        "score", lit("own")
    )
    assert 0 < model.probabilities(pa.array([""]))[0] < 0.1
    non_toxic_rows = rows(drop_toxic(docs, model, 0.7))
    assert [(row["doc_id"], row["score"]) for row in non_toxic_rows] == [
        (n, "own") for n in (0, 1, 3, 4)
    ]


def test_scores_equal_prior_without_labeled_positives(spark):
    docs = make_documents(spark, ["a", None])
    scored = rows(score_toxicity(docs, train_toxicity(docs, docs.limit(0), prior=0.25)))
    assert [row["score"] for row in scored] == pytest.approx([0.25, 0.25])


def test_non_negative_risk_matches_supervised_risk():
    rng = np.random.default_rng(0)
    toxic_margins = rng.normal(1, 1, 20)
    clean_margins = rng.normal(-1, 1, 60)
    margins = np.concatenate([toxic_margins, toxic_margins, clean_margins])
    risk, gradient = non_negative_risk(toxic_margins, margins[20:], 0.25)
    false_negative_loss = np.mean(1 / (1 + np.exp(toxic_margins)))
    false_positive_loss = np.mean(1 / (1 + np.exp(-clean_margins)))
    assert risk == pytest.approx(
        FALSE_NEGATIVE_COST * 0.25 * false_negative_loss + 0.75 * false_positive_loss
    )
    perturbed = margins + (step := rng.normal(0, 1e-6, 100))
    assert non_negative_risk(perturbed[:20], perturbed[20:], 0.25)[
        0
    ] - risk == pytest.approx(gradient @ step, rel=1e-3)


def test_gradient_reverses_when_overfitting():
    risk, gradient = non_negative_risk(np.full(5, 6.0), np.full(50, -6.0), 0.3)
    assert risk > 0 and (gradient[:5] > 0).all() and (gradient[5:] < 0).all()


def test_samples_are_bounded_distinct_and_independent_of_partitioning(spark):
    df = spark.range(6000)
    label = when(col("id") < 4, "rare").when(col("id") > 9, "common")
    value = col("id") % 2000
    sample = sample_by_label(df, label, value, 50)
    assert (
        sorted(sample["rare"]) == [0, 1, 2, 3]
        and len(set(sample["common"])) == len(sample["common"]) == 50
    )
    assert sample == sample_by_label(df.repartition(3), label, value, 50)
