"""Score document quality with repetition rules and a hashed n-gram likelihood ratio, using only DataFrame functions.

Trusted documents and the raw corpus are each modelled as a multinomial over hashed n-grams (as in Xie,
Santurkar, Ma and Liang, 2023). The features are unigrams, bigrams and two-character suffixes, which
capture case and punctuation even for rare words. A document's score is the mean log ratio of its n-grams.

Words are exploded and immediately re-aggregated. This runs as generated code within a single task,
several times faster than looping over an array, and only partial aggregates are shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    get,
    least,
    length,
    lit,
    log,
    posexplode_outer,
    regexp_count,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    split,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillcast.llm.frames import let, null_to_empty, with_lookup, words
from tillcast.sources.scratch import checkpoint

BUCKET_BITS = 15
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS, MAX_REPEAT_PERCENT = 10, 20
MIN_SCORE = -0.25
METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Log ratios are quantized to this unit, so sums are exact and results do not depend on summation order.
LOG_RATIO_UNIT = 1e-3


@dataclass(frozen=True)
class LikelihoodRatio:
    """Log ratio of trusted to raw probability for each hash bucket, in multiples of ``LOG_RATIO_UNIT``."""

    log_ratios: list[int]


def fit_likelihood_ratio(
    docs: DataFrame,
    trusted_ids: DataFrame,
    bucket_bits: int = BUCKET_BITS,
    smoothing: float = 2.0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> LikelihoodRatio:
    """Fit log ratios by counting n-grams for all ``docs`` and the ``trusted_ids`` subset in one pass.

    Each task shuffles only one partial aggregate per bucket. Both distributions get the same proportion of
    additive smoothing (``smoothing`` pseudo-counts per trusted bucket), so low counts give log ratios near
    zero and an empty trusted set gives all zeros. Null and duplicate ids are handled safely.
    """
    trusted_lookup = trusted_ids.select(
        col(id_col).alias("key"), lit(1).alias("value")
    ).distinct()
    input_df = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    flagged_df = with_lookup(
        input_df, col("id"), trusted_lookup, "trusted", sparse=True
    )
    flagged_df = flagged_df.select("trusted", words("text").alias("words"))
    bucket = explode(array(*_ngram_buckets(2**bucket_bits))).alias("bucket")
    ngrams = (
        _explode_words(flagged_df).filter("word IS NOT NULL").select("trusted", bucket)
    )
    counts = checkpoint(
        ngrams.groupBy("bucket").agg(
            F.count("trusted").alias("trusted"), F.count("*").alias("raw")
        )
    )

    trusted_fraction = (
        counts.agg(try_divide(F.sum("trusted"), F.sum("raw"))).first()[0] or 0.0
    )
    log_ratio = log(
        (col("trusted") + smoothing) / (col("raw") * trusted_fraction + smoothing)
    )
    ratios = dict(
        counts.select(
            "bucket", F.round(log_ratio / LOG_RATIO_UNIT).cast("int")
        ).collect()
    )
    return LikelihoodRatio([ratios.get(bucket, 0) for bucket in range(2**bucket_bits)])


def evaluate_quality(
    docs: DataFrame,
    model: LikelihoodRatio,
    min_score: float = MIN_SCORE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, full-text quality metrics and a filter decision for each document, preserving duplicates.

    ``n_words`` and ``word_chars`` count words and their code points, ``n_symbols`` counts the characters
    ``#*$%&|<>``, ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts words covered by repeated five-word windows. ``base_failed`` flags texts with fewer than ten
    words or more than 20% repeated words. Other texts are ``kept`` if their ``score``, in nats per
    n-gram, is at least ``min_score``. Null or empty texts get zero for all metrics and the score, and fail.
    """
    log_ratios = split(lit(",".join(map(str, model.log_ratios))), ",").cast(
        "array<int>"
    )
    terms = [log_ratios[bucket] for bucket in _ngram_buckets(len(model.log_ratios))]
    # Duplicate rows within a partition are aggregated together, then restored by the final explode.
    group_keys = ["doc_id", "text_hash", "partition"]
    df = docs.select(col(id_col).alias("doc_id"), null_to_empty(text_col).alias("text"))
    df = df.withColumns(
        {"text_hash": xxhash64("text"), "partition": spark_partition_id()}
    )
    aggregated_df = (
        _explode_words(_with_metrics(df))
        .groupBy(*group_keys)
        .agg(
            # Grouping by the metrics would allow filter pushdown into their array loops, recomputing them per word.
            *[F.max(name).alias(name) for name in METRIC_COLUMNS],
            (F.sum(sum(terms)) / F.count("*") * (LOG_RATIO_UNIT / len(terms))).alias(
                "mean"
            ),
            count_if(coalesce("position", lit(0)) == 0).cast("int").alias("copies"),
        )
    )

    word_count = col("n_words")
    score = when(word_count > 0, col("mean")).otherwise(0.0)
    failed = (word_count < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * word_count
    )
    result_cols = [
        failed.alias("base_failed"),
        (~failed & (score >= min_score)).alias("kept"),
        score.alias("score"),
    ]
    return aggregated_df.withColumn(
        "copy", explode(array_repeat(lit(0), "copies"))
    ).select("doc_id", *METRIC_COLUMNS, *result_cols)


def _explode_words(df: DataFrame) -> DataFrame:
    """Explode ``words`` into ``position``, ``word`` and ``next``. A text without words yields one row with these null."""
    exploded = df.select("*", posexplode_outer("words").alias("position", "word"))
    return exploded.withColumn("next", get("words", col("position") + 1))


def _ngram_buckets(num_buckets: int) -> list[Column]:
    ngrams = [["word"], ["word", "next"], [substring("word", -2, 2)]]
    return [
        xxhash64(lit(n), *parts).bitwiseAND(num_buckets - 1).cast("int")
        for n, parts in enumerate(ngrams)
    ]


def _with_metrics(df: DataFrame) -> DataFrame:
    """Split ``text`` into ``words`` and add the ``METRIC_COLUMNS``. Windows are compared by 64-bit hash.

    Each array column is referenced twice, so Spark computes it once instead of inlining it into the array loops.
    """
    text = col("text")
    tokens = col("words")
    windows = col("windows")

    def hash_window(first_word: Column, index: Column) -> Column:
        """Hash the window at ``index``. The last four are truncated to different lengths, so they never repeat."""
        return xxhash64(
            first_word, *[get(tokens, index + offset) for offset in range(1, WINDOW)]
        )

    indexed_windows = arrays_zip(
        windows.alias("window"), sequence(lit(1), size(windows)).alias("start")
    )
    df = (
        df.withColumn("words", words(text))
        .withColumn("windows", transform(tokens, hash_window))
        .withColumn(
            "ordered", when(_count_duplicates(windows) > 0, sort_array(indexed_windows))
        )
        .withColumns(
            {
                "starts": _duplicate_window_starts(col("ordered")),
                "lines": split(text, "\n"),
            }
        )
    )
    non_blank_lines = F.filter("lines", lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    metrics = [
        size(tokens),
        length(concat_ws("", tokens)),
        regexp_count(text, lit(f"[{SYMBOLS}]")),
        when(
            _count_duplicates(col("lines")) > 0, let(non_blank_lines, _count_duplicates)
        ).otherwise(0),
        coalesce(_count_covered_words(col("starts")), lit(0)),
    ]
    return df.withColumns(
        {name: metric.cast("long") for name, metric in zip(METRIC_COLUMNS, metrics)}
    )


def _count_duplicates(items: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return size(items) - size(array_distinct(items))


def _duplicate_window_starts(sorted_windows: Column) -> Column:
    """Return the start positions of repeated windows in ascending order. The input must be sorted by hash."""

    def is_duplicate(entry: Column, index: Column) -> Column:
        prev_hash, next_hash = (
            get(sorted_windows, index + offset)["window"] for offset in (-1, 1)
        )
        return (entry["window"] == prev_hash) | (entry["window"] == next_hash)

    return sort_array(F.filter(sorted_windows, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the sorted ``starts``, counting overlaps once."""
    word_counts = transform(
        starts, lambda start, index: least(get(starts, index + 1) - start, lit(WINDOW))
    )
    return aggregate(word_counts, lit(0), lambda acc, count: acc + count)
