"""Input data quality: profiling, cleaning, coverage, outliers and gaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillcast.jobs.exploration import run_inspection
from tillcast.operators import cleaning, periods, profiling, series, stores
from tillcast.plans.tables import COMMON_CTES_SQL, InputTables
from tillcast.settings import FLAG_COLUMNS, STORE_DAY_KEYS
from tillcast.sources import schemas
from tillcast.sources.inputs import require_unique
from tillcast.sources.scratch import create_scratch_folder


def inspect_inputs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and missing values of each column in the history, horizon and store tables."""
    return run_inspection(
        spark, InputTables(spark, data_dir).locations, create_scratch_folder(spark)
    ).reports["columns"]


INPUT_COLUMNS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS column_position,
           '{dtype.removesuffix("_ntz")}' AS column_type, count(*) AS row_count, {len(schema)} AS column_count,
           count(*) FILTER ({column} IS NULL {f"OR {column}::TEXT = 'nan'" if dtype == "double" else ""}) AS missing,
           round_even(100 * missing / nullif(row_count, 0), 2) AS missing_pct
    FROM {table}
    """
    for table, schema in {
        "store_history": schemas.STORE_HISTORY_SCHEMA,
        "horizon_days": schemas.HORIZON_DAYS_SCHEMA,
        "store_profiles": schemas.STORE_PROFILES_SCHEMA,
    }.items()
    for position, (column, dtype) in enumerate(schema.items(), start=1)
)


def clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one valid report per store and date, adding global and per-store row indices in date order."""
    reports_df = InputTables(spark, data_dir).reports.select(
        *STORE_DAY_KEYS, "report_id", "sales", "customers", *FLAG_COLUMNS
    )
    return cleaning.add_row_indices(cleaning.clean_history(reports_df))


CLEAN_HISTORY_SQL = f"""{COMMON_CTES_SQL}
SELECT store_id, trade_date, report_id, sales, customers, is_open, promo, school_holiday,
       row_number() OVER (ORDER BY trade_date, store_id) - 1 AS row_position,
       row_number() OVER (PARTITION BY store_id ORDER BY trade_date) - 1 AS series_position
FROM history
"""


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw reports retained or dropped during cleaning, by reason."""
    return cleaning.audit_cleaning(InputTables(spark, data_dir).reports)


CLEANING_AUDIT_SQL = """
WITH judged AS (
    SELECT store_id, CASE
        WHEN row_number() OVER (PARTITION BY report_id) > 1 THEN 'repeat'
        WHEN store_id IS NULL OR trade_date IS NULL THEN 'no_key'
        WHEN report_id < max(report_id) OVER (PARTITION BY store_id, trade_date) THEN 'replaced'
        WHEN sales IS NULL THEN 'missing_sales'
        WHEN sales < 0 THEN 'negative_sales'
        WHEN sales = 0 THEN 'kept_zero'
        ELSE 'kept' END AS outcome
    FROM store_history
)
SELECT outcome, count(*) AS row_count, count(DISTINCT store_id) AS stores,
       100 * count(*) / (SELECT count(*) FROM store_history) AS pct
FROM judged GROUP BY outcome
"""


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, exact quartiles and missing rates for the numeric columns of the raw reports."""
    return profiling.compute_summary_stats(
        InputTables(spark, data_dir).reports,
        ["store_id", "sales", "customers", *FLAG_COLUMNS],
    )


SUMMARY_STATS_SQL = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
           quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
           max(x) AS max_value, count(*) - count(x) AS missing,
           round_even(100 * missing / nullif(count(*), 0), 2) AS missing_pct
    FROM (SELECT {column}::DOUBLE AS x FROM store_history)
    """ for column in ["store_id", "sales", "customers", *FLAG_COLUMNS])


def summary_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each store's raw sales and customer counts."""
    return profiling.estimate_store_quartiles(
        InputTables(spark, data_dir).reports, ["sales", "customers"]
    )


def active_stores_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active stores and store-days per month from the raw reports."""
    return profiling.estimate_active_stores(InputTables(spark, data_dir).reports)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the sizes and date ranges of the training, holdout and horizon splits."""
    tables = InputTables(spark, data_dir)
    history_df = periods.with_holdout_split(tables.history(), tables.last_date)
    return periods.summarize_splits(periods.append_horizon(history_df, tables.horizon))


SPLIT_SUMMARY_SQL = f"""{COMMON_CTES_SQL}
SELECT split, count(*) AS row_count, count(DISTINCT store_id) AS stores, count(DISTINCT trade_date) AS dates,
       min(trade_date) AS first_date, max(trade_date) AS last_date, (last_date - first_date)::INT AS span_days
FROM (SELECT split, store_id, trade_date FROM history
      UNION ALL SELECT 'horizon', store_id, trade_date FROM horizon_days)
GROUP BY split
"""


def enrich_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the raw history and horizon rows to the store master data."""
    tables = InputTables(spark, data_dir)

    def tag_source(
        df: DataFrame, source: str, id_col: str, *extra_cols: str
    ) -> DataFrame:
        return df.select(
            lit(source).alias("row_kind"),
            col(id_col).alias("row_id"),
            *STORE_DAY_KEYS,
            *extra_cols,
        )

    combined_df = tag_source(
        tables.reports, "history", "report_id", "sales"
    ).unionByName(
        tag_source(tables.horizon, "horizon", "horizon_id"), allowMissingColumns=True
    )
    return stores.enrich_stores(
        combined_df,
        require_unique(
            tables.profiles.drop("notes"), ["store_id"], "the store profiles"
        ),
    )


ENRICHED_ROWS_SQL = f"""{COMMON_CTES_SQL}, raw AS (
    SELECT 'history' AS row_kind, report_id AS row_id, store_id, trade_date, sales FROM store_history
    UNION ALL SELECT 'horizon', horizon_id, store_id, trade_date, NULL FROM horizon_days
)
SELECT raw.*, p.store_id IS NOT NULL AS has_profile, store_type, assortment, area_code, floor_space,
       competition_distance
FROM raw LEFT JOIN profiles p ON raw.store_id = p.store_id
"""


def store_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each store's date range and gaps, and whether it is missing from history, horizon or master data."""
    tables = InputTables(spark, data_dir)
    return stores.compute_store_coverage(
        tables.history(), tables.horizon, tables.profiles
    )


STORE_COVERAGE_SQL = f"""{COMMON_CTES_SQL}, spans AS (
    SELECT store_id, count(*) AS n, min(trade_date) AS first_date, max(trade_date) AS last_date,
           coalesce(max(step) - 1, 0)::INT AS longest_gap
    FROM (SELECT *, lead(trade_date) OVER (PARTITION BY store_id ORDER BY trade_date) - trade_date AS step FROM history)
    GROUP BY store_id
), stores AS (
    SELECT store_id FROM history UNION SELECT store_id FROM horizon_days UNION SELECT store_id FROM profiles
)
SELECT store_id, coalesce(n, 0) AS clean_days,
       (SELECT count(*) FROM horizon_days h WHERE h.store_id = stores.store_id) AS horizon_rows,
       first_date, last_date, (last_date - first_date + 1 - n)::INT AS missing_days, longest_gap,
       store_id IN (SELECT store_id FROM profiles) AS has_profile,
       CASE WHEN store_id IN (SELECT store_id FROM horizon_days) THEN if(n > 0, 'both', 'horizon_only')
            ELSE if(n > 0, 'history_only', 'neither') END AS coverage
FROM stores LEFT JOIN spans USING (store_id)
"""


def sales_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily sales outliers per store using the interquartile range (IQR) rule."""
    return series.detect_sales_outliers(InputTables(spark, data_dir).history())


SALES_OUTLIERS_SQL = f"""{COMMON_CTES_SQL}, fences AS (
    SELECT store_id, quantile_cont(sales::DOUBLE, 0.25) AS q1, quantile_cont(sales::DOUBLE, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM history WHERE sales > 0 GROUP BY store_id
)
SELECT store_id, trade_date, sales, lower_fence, upper_fence, if(sales < lower_fence, 'low', 'high') AS side
FROM history JOIN fences USING (store_id)
WHERE sales > 0 AND sales NOT BETWEEN lower_fence AND upper_fence
"""


def fill_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill date gaps in each store's series, imputing its median sales for that day of the week."""
    return series.fill_missing_days(InputTables(spark, data_dir).history())


FILLED_DAYS_SQL = f"""{COMMON_CTES_SQL}, stores AS (
    SELECT store_id, median(sales::DOUBLE) AS store_median,
           generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY) AS days
    FROM history GROUP BY store_id
), weekdays AS (
    SELECT store_id, dayofweek, median(sales::DOUBLE) AS weekday_median FROM history GROUP BY ALL
), grid AS (
    SELECT store_id, store_median, unnest(days)::DATE AS trade_date FROM stores
)
SELECT grid.store_id, grid.trade_date, coalesce(sales, weekday_median, store_median) AS filled_sales,
       CASE WHEN sales IS NOT NULL THEN 'observed' WHEN weekday_median IS NOT NULL THEN 'weekday_median'
            ELSE 'store_median' END AS fill_kind
FROM grid LEFT JOIN history USING (store_id, trade_date)
LEFT JOIN weekdays w ON w.store_id = grid.store_id AND w.dayofweek = isodow(grid.trade_date) - 1
"""
