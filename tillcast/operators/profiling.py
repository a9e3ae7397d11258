"""Data profiling: table shape, missing values, distributions and correlations."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    nanvl,
    percentile_approx,
    regr_count,
    stddev_samp,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    trunc,
    xxhash64,
)

from tillcast.functions.numeric import finite_or_null, pearson, rounded_percent
from tillcast.operators.cleaning import has_store_day_key
from tillcast.operators.ordering import compute_exact_quantiles
from tillcast.settings import STORE_DAY_KEYS
from tillcast.sources.schemas import quote_identifier

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def explode_records(records: list[dict[str, Column]]) -> Column:
    """Return a generator column that emits one row per record. All records must have the same fields."""
    structs = [
        struct(*[value.alias(name) for name, value in record.items()])
        for record in records
    ]
    return inline(array(*structs))


def preview(
    df: DataFrame, num_rows: int = 5, order_by: list[str] | None = None
) -> DataFrame:
    """Return the first ``num_rows`` rows. Without ``order_by`` they are arbitrary, but the scan stops early."""
    return (df.orderBy(*order_by) if order_by else df).limit(num_rows)


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type, missing-value statistics and the table shape."""
    row_count = count("*")
    records = []
    for position, (name, dtype) in enumerate(df.dtypes, start=1):
        missing_count = row_count - count(_nan_to_null(name, dtype))
        records.append(
            {
                "column_name": lit(name),
                "column_position": lit(position),
                "column_type": lit(dtype.removesuffix("_ntz")),
                "row_count": row_count,
                "column_count": lit(len(df.columns)),
                "missing": missing_count,
                "missing_pct": rounded_percent(missing_count, row_count),
            }
        )
    return df.select(explode_records(records))


def profile_nulls(df: DataFrame) -> DataFrame:
    """Return the count and percentage of null or NaN values in each column."""
    return profile_table(df).select("column_name", "missing", "missing_pct")


def _nan_to_null(name: str, dtype: str) -> Column:
    value = col(quote_identifier(name))
    return nanvl(value, lit(None)) if dtype in ("float", "double") else value


def compute_summary_stats(df: DataFrame, columns: list[str]) -> DataFrame:
    """Compute count, mean, standard deviation, min, max, exact quartiles and missing rate of numeric columns."""
    dtypes = dict(df.dtypes)
    records = []
    for name in columns:
        value = _nan_to_null(name, dtypes[name]).cast("double")
        records.append(
            {
                "column_name": lit(name),
                "n": count(value),
                "mean": avg(value),
                "std": stddev_samp(value),
                "min_value": F.min(value),
                "max_value": F.max(value),
                "missing": count("*") - count(value),
            }
        )
    missing_pct = rounded_percent(col("missing"), col("missing") + col("n"))
    return (
        df.select(explode_records(records))
        .join(compute_exact_quantiles(df, columns, QUARTILES), "column_name", "left")
        .select(
            "column_name",
            "n",
            "mean",
            "std",
            "min_value",
            *QUARTILES,
            "max_value",
            "missing"
        )
        .withColumn("missing_pct", missing_pct)
    )


def estimate_store_quartiles(
    reports: DataFrame, columns: list[str], accuracy: int = 250
) -> DataFrame:
    """Compute min, max and approximate quartiles per store and column, with rank error at most n / ``accuracy``.

    The sketches use partial aggregation, so a very large store is never sorted or sent to a single task.
    """
    records = [
        {
            "column_name": lit(name),
            "n": count(name),
            "min_value": F.min(name),
            "quartiles": percentile_approx(name, list(QUARTILES.values()), accuracy),
            "max_value": F.max(name),
        }
        for name in columns
    ]
    quartiles = [
        col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    ]
    return (
        reports.filter(col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(explode_records(records))
        .filter(col("n") > 0)
        .select("store_id", "column_name", "n", "min_value", *quartiles, "max_value")
    )


def estimate_active_stores(reports: DataFrame, log2_entries: int = 14) -> DataFrame:
    """Estimate distinct stores and store-days with sales per month from raw reports, without deduplicating.

    Theta sketches are exact up to 2 ** ``log2_entries`` values and, at the default, have a standard
    error of 0.8% beyond that. They are unaffected by row order and duplicates.
    """

    def estimate_distinct_count(value: Column) -> Column:
        return theta_sketch_estimate(theta_sketch_agg(value, log2_entries))

    return (
        reports.filter(has_store_day_key() & (col("sales") > 0))
        .groupBy(trunc("trade_date", "month").alias("month_start"))
        .agg(
            count("*").alias("reports"),
            estimate_distinct_count(col("store_id")).alias("stores"),
            estimate_distinct_count(xxhash64(*STORE_DAY_KEYS)).alias("store_days"),
        )
    )


def compute_correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Compute pairwise Pearson correlations, each over the rows where both columns are finite."""
    columns = sorted(columns)
    values_df = df.select(
        array(*[finite_or_null(col(name).cast("double")) for name in columns]).alias(
            "values"
        )
    )
    # A null placeholder row keeps every column pair in the result even when the input is empty.
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        lit(None).alias("values")
    )
    column_pairs = [
        {"a": lit(a), "b": lit(b)} for a, b in combinations(range(len(columns)), 2)
    ]
    a = col("a")
    b = col("b")
    names = lit(columns)
    x, y = col("x"), col("y")
    return (
        values_df.union(placeholder_df)
        .select("values", explode_records(column_pairs))
        .withColumns({"x": col("values")[a], "y": col("values")[b]})
        .groupBy(a, b)
        .agg(regr_count(x, y).alias("n"), pearson(x, y).alias("correlation"))
        .select(
            names[a].alias("feature_a"), names[b].alias("feature_b"), "n", "correlation"
        )
    )
