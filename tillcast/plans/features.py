"""Feature tables for training and scoring."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.calendar import calendar_flags, calendar_labels, calendar_parts
from tillcast.functions.windows import lag_features, store_window
from tillcast.jobs.exploration import run_feature_table, run_training_rows
from tillcast.operators import averages, features, periods, profiling, stores
from tillcast.operators.partitioning import materialize_by_store
from tillcast.plans.tables import COMMON_CTES_SQL, InputTables
from tillcast.settings import (
    EXTENDED_LAGS,
    FLAG_COLUMNS,
    LAGS,
    ROLLING_WINDOWS,
    STORE_DAY_KEYS,
)
from tillcast.sources.scratch import create_scratch_folder

_CALENDAR_PARTS_SQL = """
    year(trade_date)::INT AS year, month(trade_date)::INT AS month, day(trade_date)::INT AS day,
    (isodow(trade_date) - 1)::INT AS dayofweek, dayofyear(trade_date)::INT AS dayofyear,
    weekofyear(trade_date)::INT AS weekofyear, quarter(trade_date)::INT AS quarter"""

_CALENDAR_FLAGS_SQL = """
    (isodow(trade_date) > 5)::INT AS is_weekend, (day(trade_date) = 1)::INT AS is_month_start,
    (day(trade_date + 1) = 1)::INT AS is_month_end"""

_PAST_SALES_SQL = {f"lag_{k}": f"lag(sales, {k}) OVER series" for k in LAGS} | {
    f"rolling_{name}_{w}": f"{function}(sales) OVER (series ROWS BETWEEN {w} PRECEDING AND 1 PRECEDING)"
    for w in ROLLING_WINDOWS
    for name, function in {"mean": "avg", "std": "stddev_samp"}.items()
}


def feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the feature table: store attributes, split, and calendar, lag and rolling features."""
    inputs = InputTables(spark, data_dir).locations
    return run_feature_table(
        spark, inputs.history, inputs.stores, create_scratch_folder(spark)
    ).tables["features"]


FEATURE_TABLE_SQL = f"""{COMMON_CTES_SQL}
SELECT store_id, trade_date, sales, floor_space, competition_distance, split, {_CALENDAR_PARTS_SQL},
       sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos,
       sin(2 * pi() * day / 31) AS day_sin, cos(2 * pi() * day / 31) AS day_cos,
       sin(2 * pi() * dayofweek / 7) AS dayofweek_sin, cos(2 * pi() * dayofweek / 7) AS dayofweek_cos,
       {_CALENDAR_FLAGS_SQL}, {", ".join(f"{expr} AS {name}" for name, expr in _PAST_SALES_SQL.items())}
FROM history LEFT JOIN profiles USING (store_id)
WINDOW series AS (PARTITION BY store_id ORDER BY trade_date)
"""


def complete_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric model inputs, including ten lags, dropping rows with any missing value."""
    inputs = InputTables(spark, data_dir).locations
    return run_training_rows(
        spark, inputs.history, inputs.stores, create_scratch_folder(spark)
    ).tables["training_rows"]


COMPLETE_TRAINING_ROWS_SQL = f"""{COMMON_CTES_SQL}, described AS (
    SELECT store_id, trade_date, split, sales, customers, is_open, promo, school_holiday, floor_space,
           competition_distance, {", ".join(f"lag(sales, {k}) OVER series AS lag_{k}" for k in EXTENDED_LAGS)}
    FROM history LEFT JOIN profiles USING (store_id)
    WINDOW series AS (PARTITION BY store_id ORDER BY trade_date)
)
SELECT * FROM described WHERE COLUMNS(*) IS NOT NULL
"""


def horizon_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build calendar fields, labels and the holiday flag for each store-day in the forecast horizon."""
    tables = InputTables(spark, data_dir)
    calendar_cols = calendar_parts() | calendar_labels() | calendar_flags()
    df = stores.with_holidays(
        tables.horizon, tables.profiles, tables.holidays
    ).withColumns(calendar_cols)
    return df.select("horizon_id", *STORE_DAY_KEYS, *calendar_cols, "is_holiday")


HORIZON_CALENDAR_SQL = f"""
SELECT horizon_id, store_id, trade_date, {_CALENDAR_PARTS_SQL}, dayname(trade_date) AS day_name,
       strftime(trade_date, '%b') AS month_name, {_CALENDAR_FLAGS_SQL},
       EXISTS (FROM holiday_calendar JOIN store_profiles p USING (area_code)
               WHERE p.store_id = h.store_id AND holiday_date = h.trade_date)::INT AS is_holiday
FROM horizon_days h
"""


def horizon_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lag and rolling features for the horizon from history, filling unknown values with zero."""
    tables = InputTables(spark, data_dir)
    return features.build_horizon_lag_features(
        tables.history(), tables.horizon.select("horizon_id", *STORE_DAY_KEYS)
    )


HORIZON_LAGS_SQL = f"""{COMMON_CTES_SQL}, described AS (
    SELECT *, {", ".join(f"{expr} AS {name}" for name, expr in _PAST_SALES_SQL.items())}
    FROM (SELECT NULL AS horizon_id, store_id, trade_date, sales FROM history
          UNION ALL SELECT horizon_id, store_id, trade_date, NULL FROM horizon_days)
    WINDOW series AS (PARTITION BY store_id ORDER BY trade_date, horizon_id NULLS FIRST)
)
SELECT horizon_id, store_id, trade_date, {", ".join(f"coalesce({name}, 0) AS {name}" for name in _PAST_SALES_SQL)},
       {" + ".join(f"(described.{name} IS NULL)::INT" for name in _PAST_SALES_SQL)} AS zero_filled
FROM described WHERE horizon_id IS NOT NULL
"""


def horizon_safe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one feature table for training, validation and horizon, using store averages instead of lags."""
    tables = InputTables(spark, data_dir)
    history_df = materialize_by_store(tables.history(*FLAG_COLUMNS))
    df = averages.build_horizon_safe_features(
        history_df, tables.horizon, tables.last_date
    )
    return df.select(
        "split",
        *STORE_DAY_KEYS,
        "sales",
        *FLAG_COLUMNS,
        "store_weekday_avg",
        "store_month_avg",
    )


HORIZON_SAFE_FEATURES_SQL = f"""{COMMON_CTES_SQL}, basis AS (
    SELECT false AS ahead, *, month(trade_date) AS month FROM history WHERE split = 'train'
    UNION ALL SELECT true, *, month(trade_date) FROM history
), days AS (
    SELECT *, split = 'horizon' AS ahead, isodow(trade_date) - 1 AS dayofweek, month(trade_date) AS month
    FROM (SELECT split, store_id, trade_date, sales, is_open, promo, school_holiday FROM history
          UNION ALL SELECT 'horizon', store_id, trade_date, NULL, is_open, promo, school_holiday FROM horizon_days)
)
SELECT split, store_id, trade_date, sales, is_open, promo, school_holiday,
       coalesce(w.mean, s.mean, o.mean) AS store_weekday_avg, coalesce(m.mean, s.mean, o.mean) AS store_month_avg
FROM days
LEFT JOIN (SELECT ahead, store_id, dayofweek, avg(sales) AS mean FROM basis GROUP BY ALL) w
    USING (ahead, store_id, dayofweek)
LEFT JOIN (SELECT ahead, store_id, month, avg(sales) AS mean FROM basis GROUP BY ALL) m USING (ahead, store_id, month)
LEFT JOIN (SELECT ahead, store_id, avg(sales) AS mean FROM basis GROUP BY ALL) s USING (ahead, store_id)
LEFT JOIN (SELECT ahead, avg(sales) AS mean FROM basis GROUP BY ALL) o USING (ahead)
"""


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize flags, day of week and store attributes using training set statistics."""
    tables = InputTables(spark, data_dir)
    feature_cols = [
        "is_open",
        "promo",
        "dayofweek",
        "floor_space",
        "competition_distance",
    ]
    df = stores.with_store_measures(
        tables.history("is_open", "promo"), tables.profiles
    ).withColumns(calendar_parts())
    train_df, _ = periods.split_train_valid(df, tables.last_date)
    scaling_params = features.fit_scaling(train_df, feature_cols)
    scaled_df = features.standard_scale(
        periods.with_holdout_split(df, tables.last_date), scaling_params
    )
    return scaled_df.select(
        *STORE_DAY_KEYS, "split", *[f"z_{name}" for name in feature_cols]
    )


STANDARD_SCALE_SQL = f"""{COMMON_CTES_SQL}, inputs AS (
    SELECT * REPLACE (if(isfinite(competition_distance), competition_distance, NULL) AS competition_distance)
    FROM history LEFT JOIN profiles USING (store_id)
), training AS (
    FROM inputs WHERE split = 'train'
)
SELECT store_id, trade_date, split, {", ".join(
    f'''({x} - (SELECT avg({x}) FROM training))
        / (SELECT if(min({x}) < max({x}), stddev_pop({x}), 1) FROM training) AS z_{x}'''
    for x in ["is_open", "promo", "dayofweek", "floor_space", "competition_distance"]
)}
FROM inputs
"""


def category_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode store type, assortment and area as deterministic integer codes."""
    return stores.encode_categories(
        InputTables(spark, data_dir).profiles, ["store_type", "assortment", "area_code"]
    )


CATEGORY_CODES_SQL = """
WITH labelled AS (
    SELECT store_id, unnest(['store_type', 'assortment', 'area_code']) AS attribute,
           nullif(lower(trim(unnest([store_type, assortment, area_code]), ' ')), '') AS label
    FROM store_profiles
)
SELECT *, if(label IS NULL, NULL, dense_rank() OVER (PARTITION BY attribute ORDER BY label NULLS LAST) - 1)::INT AS code
FROM labelled
"""


def horizon_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each store-day with total sales for each of the following six weeks."""
    return features.build_horizon_labels(InputTables(spark, data_dir).history())


HORIZON_LABELS_SQL = f"""{COMMON_CTES_SQL}, weeks AS (
    SELECT a.store_id, a.trade_date, (b.trade_date - a.trade_date + 6) // 7 AS week, sum(b.sales)::BIGINT AS total
    FROM history a JOIN history b ON a.store_id = b.store_id AND b.trade_date - a.trade_date BETWEEN 1 AND 42
    GROUP BY ALL HAVING count(*) = 7
)
SELECT store_id, trade_date, {", ".join(f"max(total) FILTER (week = {k}) AS week_{k}" for k in range(1, 7))}
FROM history LEFT JOIN weeks USING (store_id, trade_date) GROUP BY ALL
"""


def future_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend each store's observed dates by six weeks."""
    return periods.build_future_calendar(InputTables(spark, data_dir).history())


FUTURE_CALENDAR_SQL = f"""{COMMON_CTES_SQL}, steps AS (
    SELECT store_id, max(trade_date) AS last_date, unnest(range(1, 43))::INT AS step FROM history GROUP BY store_id
)
SELECT store_id, trade_date AS ds, sales AS y, 0 AS days_ahead FROM history
UNION ALL SELECT store_id, last_date + step, NULL, step FROM steps
"""


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations among sales and nine candidate features to detect signal, redundancy and leakage."""
    tables = InputTables(spark, data_dir)
    df = tables.history("customers", *FLAG_COLUMNS).withColumns(
        lag_features(store_window(), [1, 7])
    )
    df = stores.with_store_measures(df, tables.profiles).withColumn(
        "dayofweek", calendar_parts()["dayofweek"]
    )
    return profiling.compute_correlation_matrix(df, df.drop(*STORE_DAY_KEYS).columns)


FEATURE_CORRELATIONS_SQL = f"""{COMMON_CTES_SQL}, wide AS (
    SELECT store_id, trade_date, sales, customers, is_open, promo, school_holiday, dayofweek, floor_space,
           competition_distance, lag(sales, 1) OVER series AS lag_1, lag(sales, 7) OVER series AS lag_7
    FROM history LEFT JOIN profiles USING (store_id)
    WINDOW series AS (PARTITION BY store_id ORDER BY trade_date)
), tall AS (
    FROM (FROM wide UNION ALL BY NAME SELECT 0 AS store_id, DATE 'infinity' AS trade_date)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (store_id, trade_date))))
), paired AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, isfinite(a.value + b.value) AS usable,
           if(usable, a.value, NULL) AS x, if(usable, b.value, NULL) AS y
    FROM tall a JOIN tall b USING (store_id, trade_date) WHERE a.feature < b.feature
)
SELECT feature_a, feature_b, count(x) AS n, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM paired GROUP BY ALL
"""
