"""Mix sources to target weights with hash-based sampling, using only DataFrame functions.

Each document gets a sampling hash. A source is repeated for as many full epochs as fit its target,
and the remainder is sampled with a hash threshold. The threshold comes from a histogram of word counts
by source and hash bucket, refining only the boundary bucket. Documents are never sorted, and the mix
for a smaller budget is a subset of the mix for any larger one.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillcast.llm.frames import temp_column_name, with_lookup, words
from tillcast.operators.ordering import with_position
from tillcast.sources.scratch import checkpoint

DRAW_BITS, BUCKET_BITS = 56, 8


@dataclass(frozen=True)
class CorpusStats:
    """Per-document ``doc_id``, ``source``, ``size`` and ``draw`` (sampling hash), and per-source ``source_size``."""

    rows: DataFrame
    sources: DataFrame
    source: Column
    draw: Column


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan with ``source_size``, ``target``, full ``epochs`` and ``threshold`` per ``source`` and ``budget``."""

    inventory: CorpusStats
    budgets: list[float]
    thresholds: DataFrame

    def report(self, budget: float | None = None) -> DataFrame:
        """Return per-document stats with ``source_size``, ``target``, ``copies`` and ``taken`` (sampled word count)."""
        rule_col = temp_column_name()
        doc_stats = self._with_rule(
            self.inventory.rows, col("source"), budget, rule_col
        )
        copies = _num_copies(col(rule_col), col("draw"))
        result_cols = [copies.alias("copies"), (copies * col("size")).alias("taken")]
        return doc_stats.select(
            "doc_id",
            "source",
            "size",
            f"{rule_col}.source_size",
            f"{rule_col}.target",
            *result_cols,
        )

    def mix(self, docs: DataFrame, budget: float | None = None) -> DataFrame:
        """Resample ``docs`` according to the plan for ``budget``, which defaults to the largest one."""
        rule_col = temp_column_name()
        repeats = array_repeat(lit(0), _num_copies(col(rule_col), self.inventory.draw))
        docs_with_rule = self._with_rule(docs, self.inventory.source, budget, rule_col)
        return docs_with_rule.withColumn(rule_col, explode(repeats)).drop(rule_col)

    def _with_rule(
        self, df: DataFrame, source: Column, budget: float | None, output_col: str
    ) -> DataFrame:
        budget = max(self.budgets) if budget is None else budget
        if budget not in self.budgets:
            raise ValueError(f"the plan has only the budgets {self.budgets}")
        rule = struct("source_size", "target", "epochs", "threshold")
        rules = self.thresholds.filter(col("budget") == budget).select(
            _null_safe_join_key().alias("key"), rule.alias("value")
        )
        return with_lookup(df, struct(source.alias("source")), rules, output_col)


def compute_corpus_stats(
    docs: DataFrame,
    size: Column | None = None,
    seed: int = 42,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> CorpusStats:
    """Compute document and source sizes in one scan. ``size`` defaults to the word count; null counts as 0.

    Null is treated as its own source. Rows with the same id and text share a hash and are sampled together.
    """
    size = F.size(words(text_col)) if size is None else greatest(size, lit(0))
    sample_hash = shiftrightunsigned(
        xxhash64(lit(seed), id_col, text_col), 64 - DRAW_BITS
    )
    columns = {
        "doc_id": col(id_col),
        "source": col(source_col),
        "size": size.cast("long"),
        "draw": sample_hash,
    }
    doc_stats = checkpoint(
        docs.select(*[column.alias(name) for name, column in columns.items()])
    )
    sources = checkpoint(
        doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    return CorpusStats(doc_stats, sources, col(source_col), sample_hash)


def cyclic_weights(stats: CorpusStats, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with null last."""
    sources = stats.sources.select("source", col("source").isNull().alias("unnamed"))
    weight = lit([float(value) for value in cycle])[
        (col("position") % len(cycle)).cast("int")
    ]
    return with_position(sources, ["unnamed", "source"], "position").select(
        "source", weight.alias("weight")
    )


def plan_mix(
    stats: CorpusStats,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: float = 3,
) -> MixPlan:
    """Compute per-source hash thresholds for ``budgets``, given as fractions of the total word count.

    Each budget is allocated by ``weight``. Duplicate sources have their weights summed, and sources
    without a positive weight get nothing. Targets are capped at ``max_epochs`` times the source size,
    and the excess is redistributed. Each source's sampled word count is within half a document of its
    target, counting rows with the same id and text as one document.
    """
    weights = weights.groupBy(_null_safe_join_key().alias("key")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = stats.sources.join(weights, _null_safe_join_key() == col("key"), "left")
    sources = checkpoint(
        sources.select(
            "source", "source_size", greatest("weight", lit(0.0)).alias("weight")
        )
    )
    budgets = sorted({float(budget) for budget in budgets})
    targets = reduce(
        DataFrame.unionByName,
        [_allocate_targets(sources, budget, max_epochs) for budget in budgets],
    )

    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remaining_words = greatest(col("target") - epochs * col("source_size"), lit(0.0))
    initial_state = {
        "epochs": epochs,
        "need": remaining_words,
        "bucket": lit(0).cast("long"),
        "threshold": when(remaining_words == 0, 0),
    }
    searches = checkpoint(targets.withColumns(initial_state))
    doc_stats = stats.rows.filter("size > 0")
    resolved_dfs = []
    for shift in range(DRAW_BITS, -1, -BUCKET_BITS):
        resolved_dfs.append(
            searches.filter("threshold IS NOT NULL").drop("need", "bucket")
        )
        searches = searches.filter("threshold IS NULL")
        if not searches.count():
            break
        if shift < DRAW_BITS:
            doc_stats = _filter_boundary_rows(doc_stats, searches, shift)
        searches = checkpoint(
            _refine_searches(searches, doc_stats, shift - BUCKET_BITS)
        )
    return MixPlan(stats, budgets, reduce(DataFrame.unionByName, resolved_dfs))


def _allocate_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess until no further source reaches its cap."""
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    allocation, prev_num_capped = lit(0.0), -1
    while True:
        is_capped = (weight > 0) & (allocation >= cap)
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            target = least(allocation, cap).alias("target")
            return sources.select(
                "source", lit(budget).alias("budget"), "source_size", target
            )
        allocation = (
            (budget * total_words - (capped_words or 0)) * weight / uncapped_weight
        )
        prev_num_capped = num_capped


def _filter_boundary_rows(
    doc_stats: DataFrame, searches: DataFrame, shift: int
) -> DataFrame:
    """Keep the rows that fall in the boundary bucket of an unresolved threshold search."""
    boundaries = searches.select(
        _null_safe_join_key(col("bucket")).alias("key"), lit(True).alias("value")
    ).distinct()
    return checkpoint(
        with_lookup(
            doc_stats,
            _null_safe_join_key(shiftright("draw", shift)),
            boundaries,
            "found",
            "inner",
        ).drop("found")
    )


def _refine_searches(
    searches: DataFrame, doc_stats: DataFrame, shift: int
) -> DataFrame:
    """Narrow each search to the sub-bucket where the cumulative word count exceeds the remaining target.

    If that bucket has a single distinct hash, the threshold includes or excludes it, whichever is closer to the target.
    """
    histogram = doc_stats.groupBy(
        "source", shiftright("draw", shift).alias("finer")
    ).agg(
        F.sum("size").alias("words"),
        F.min("draw").alias("lowest"),
        F.max("draw").alias("highest"),
    )
    histogram = histogram.withColumn(
        "key", _null_safe_join_key(shiftright("finer", BUCKET_BITS))
    ).drop("source")
    preceding_words = F.sum("words").over(
        Window.partitionBy("key").orderBy("finer")
    ) - col("words")
    joined = searches.withColumn("key", _null_safe_join_key(col("bucket"))).join(
        histogram.withColumn("before", preceding_words), "key"
    )

    remaining_words = col("need") - col("before")
    threshold = when(
        col("lowest") == col("highest"),
        col("lowest") + (2 * remaining_words >= col("words")).cast("long"),
    )
    boundary_buckets = joined.filter(
        (remaining_words >= 0) & (remaining_words < col("words"))
    )
    refined = boundary_buckets.withColumns(
        {"need": remaining_words, "bucket": col("finer"), "threshold": threshold}
    )
    return refined.select(searches.columns)


def _null_safe_join_key(bucket: Column | None = None) -> Column:
    """Build a struct join key so that null sources match each other."""
    return (
        struct("source") if bucket is None else struct("source", bucket.alias("bucket"))
    )


def _num_copies(rule: Column, sample_hash: Column) -> Column:
    return (rule["epochs"] + (sample_hash < rule["threshold"]).cast("int")).cast("int")
