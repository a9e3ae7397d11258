"""Test mix targets against hand-computed water-filling, and sampling thresholds against a sort by hash."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import make_documents, rows
from tillcast.llm.mixing import cyclic_weights, plan_mix, compute_corpus_stats

BUDGETS = (0.2, 1.0)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = rng.choices(
        ["B", "a", "tiny", "é", "😀", None], [60, 20, 1, 8, 8, 4], k=3000
    )
    return make_documents(
        spark,
        [rng.choice([None, "w " * rng.randrange(40)]) for _ in sources],
        source=sources,
    )


@pytest.fixture(scope="module")
def plan(docs):
    stats = compute_corpus_stats(docs)
    return plan_mix(stats, cyclic_weights(stats, (1, 2, 3)), BUDGETS)


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    stats = compute_corpus_stats(
        make_documents(spark, [""] * 6, source=["😀", None, "a", "￿", "B", "a"])
    )
    assert dict(cyclic_weights(stats, (1, 2, 3)).collect()) == {
        "B": 1,
        "a": 2,
        "￿": 3,
        "😀": 1,
        None: 2,
    }


def test_redistributes_excess_budget_from_capped_sources(spark):
    sizes = {"a": 10, "b": 90, "c": 500, None: 300, "empty": 0, "unweighted": 100}
    stats = compute_corpus_stats(
        make_documents(
            spark, ["w " * size for size in sizes.values()], source=list(sizes)
        )
    )
    weights = spark.createDataFrame(
        [("a", 2), ("b", 2), ("c", 1), (None, 3), ("empty", 1)],
        "source string, weight int",
    )
    report = rows(plan_mix(stats, weights).report())
    assert [row["target"] for row in report] == pytest.approx([30, 270, 175, 525, 0, 0])
    assert [row["taken"] for row in report] == [30, 270, 0, 600, 0, 0]


@pytest.mark.parametrize("budget", BUDGETS)
def test_thresholds_select_hash_ordered_prefix_closest_to_target(plan, budget):
    report = (
        plan.report(budget)
        .toPandas()
        .merge(plan.inventory.rows.select("doc_id", "draw").toPandas())
    )
    assert report.drop_duplicates("source").target.sum() == pytest.approx(
        budget * report["size"].sum()
    )
    for _, group in report.sort_values("draw").groupby("source", dropna=False):
        prefix_sums = np.cumsum([0, *np.tile(group["size"], 3)])
        assert abs(group.taken.sum() - group.target.iloc[0]) == pytest.approx(
            np.abs(prefix_sums - group.target.iloc[0]).min()
        )
        assert group.copies.is_monotonic_decreasing and group.copies.max() <= min(
            group.copies.min() + 1, 3
        )


def test_mixes_match_report_and_are_nested_across_budgets(docs, plan):
    small_mix, large_mix = (
        Counter(row["doc_id"] for row in rows(plan.mix(docs.repartition(3), budget)))
        for budget in BUDGETS
    )
    assert (
        small_mix
        < large_mix
        == Counter({row["doc_id"]: row["copies"] for row in rows(plan.report())})
    )
    assert plan.mix(docs).columns == docs.columns
    with pytest.raises(ValueError, match="budgets"):
        plan.mix(docs, 0.5)


def test_duplicate_rows_get_same_copy_count(spark):
    stats = compute_corpus_stats(make_documents(spark, ["a b"] * 4, doc_id=[1] * 4))
    report = plan_mix(stats, cyclic_weights(stats, [1]), [1.7]).report()
    assert [row["copies"] for row in rows(report)] == [2] * 4
