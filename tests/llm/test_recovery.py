"""Test large-cluster scenarios: executor loss and lookup tables too large to broadcast."""

import pytest

import corpus_pipeline
from tests.support import simulate_executor_loss
from tillcast.llm import frames, queries


def collect_sorted(df) -> list[str]:
    """Collect rows as sorted strings, so the order is deterministic even with nulls and ties."""
    return sorted(map(str, df.toArrow().to_pylist()))


@pytest.mark.parametrize(
    "query",
    [queries.pii_surrogates, queries.kneser_ney_scores, queries.nearest_vectors],
    ids=lambda q: q.__name__,
)
def test_recomputes_same_result_after_executor_loss(spark, odd_corpus, query):
    result = query(spark, odd_corpus)
    expected = collect_sorted(result)
    simulate_executor_loss(spark)
    assert expected and collect_sorted(result) == expected


def unique_documents(spark, folder: str):
    return corpus_pipeline.drop_near_duplicates(
        spark, queries.read(spark, folder), folder
    )


@pytest.mark.parametrize(
    "query",
    [queries.likelihood_ratio_quality, unique_documents],
    ids=lambda q: q.__name__,
)
def test_shuffle_join_matches_broadcast_join_and_survives_executor_loss(
    spark, odd_corpus, monkeypatch, query
):
    expected = collect_sorted(query(spark, odd_corpus))
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    result = query(spark, odd_corpus)
    assert collect_sorted(result) == expected
    simulate_executor_loss(spark)
    assert collect_sorted(result) == expected
