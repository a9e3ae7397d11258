"""Read job inputs from Parquet or CSV with headers, and standardize their column names and types."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    nanvl,
    raise_error,
    trim,
    try_to_date,
    when,
    xxhash64,
)

from tillcast.errors import InputError
from tillcast.settings import STORE_DAY_KEYS
from tillcast.sources import filesystem, schemas
from tillcast.sources.csv_files import (
    ISO_DATE_PATTERN,
    ISO_TIME_PATTERN,
    infer_types,
    read_csv,
)
from tillcast.sources.result_tables import is_result_table, read_result
from tillcast.sources.roles import standardize_column_names
from tillcast.sources.scratch import materialize


@dataclass(frozen=True)
class Layout:
    """Read options that cannot be inferred from the input files.

    ``date_format`` is a Spark date pattern for non-ISO dates. ``columns`` maps standard names to
    source headers, such as ``{"store_id": "Shop"}``. ``single_series`` declares that a history
    without a store column is one series, in which later reports supersede earlier ones for the same date.
    """

    date_format: str | None = None
    columns: Mapping[str, str] = field(default_factory=dict)
    single_series: bool = False


def read_table(spark: SparkSession, path: str, schema: dict[str, str]) -> DataFrame:
    """Read a Parquet table that is known to match one of the standard schemas."""
    return spark.read.schema(schemas.to_ddl(schema)).parquet(path)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or folder, a result table or plain Parquet without standardizing names or types."""
    if _is_csv(spark, path):
        return infer_types(read_csv(spark, path))
    return (
        read_result(spark, path)
        if is_result_table(spark, path)
        else spark.read.parquet(path)
    )


def read_reports(
    spark: SparkSession, path: str, options: Layout = Layout()
) -> DataFrame:
    """Read sales reports, rejecting conflicting rows if there is no ``report_id`` to identify the latest.

    Without a store column, distinct rows for the same date could belong to different stores, so they
    raise ``InputError`` unless ``options.single_series`` is set.
    """
    reports = _read_input(
        spark, path, schemas.STORE_HISTORY_SCHEMA, ["trade_date", "sales"], options
    )
    if "store_id" not in reports.columns and not options.single_series:
        description = "a history without a store column (name that column, or declare a single series)"
        require_unique(
            reports.drop("report_id").distinct(), ["trade_date"], description
        )
    reports = _with_default_store_id(reports)
    if "report_id" in reports.columns:
        return reports
    require_unique(reports.distinct(), STORE_DAY_KEYS, "a history without report ids")
    return reports.withColumn("report_id", lit(0).cast("bigint"))


def read_horizon(
    spark: SparkSession, path: str, options: Layout = Layout()
) -> DataFrame:
    """Read the store-days to predict, each with a unique ``horizon_id`` that defaults to a hash of its key."""
    horizon = _read_input(
        spark, path, schemas.HORIZON_DAYS_SCHEMA, ["trade_date"], options
    )
    horizon = _with_default_store_id(horizon).drop("sales")
    if "horizon_id" in horizon.columns:
        return require_unique(horizon, ["horizon_id"], "the horizon")
    return require_unique(horizon, STORE_DAY_KEYS, "a horizon without ids").withColumn(
        "horizon_id", xxhash64(*STORE_DAY_KEYS)
    )


def read_profiles(
    spark: SparkSession, path: str, options: Layout = Layout()
) -> DataFrame:
    """Read store master data and validate that it has one row per store."""
    profiles = _read_input(
        spark, path, schemas.STORE_PROFILES_SCHEMA, ["store_id"], options
    )
    return require_unique(profiles, ["store_id"], "the store profiles")


def require_columns(
    df: DataFrame, required_cols: Iterable[str], description: str
) -> DataFrame:
    """Return ``df``, or raise ``InputError`` if a required column is missing."""
    missing = [name for name in required_cols if name not in df.columns]
    if missing:
        raise InputError(f"{description} lacks the columns {missing}")
    return df


def require_unique(df: DataFrame, keys: list[str], description: str) -> DataFrame:
    """Return ``df``, or raise ``InputError`` if it has duplicate non-null keys."""
    duplicate = (
        df.dropna(subset=keys).groupBy(*keys).count().filter("count > 1").first()
    )
    if duplicate is not None:
        key = {name: duplicate[name] for name in keys}
        raise InputError(f"repeated key in {description}: {key}")
    return df


def parse_dates(text: Column, date_format: str | None = None) -> Column:
    """Parse dates with ``date_format``, or as full ISO dates with optional time. Invalid non-blank values fail the job."""
    if date_format is not None:
        return _require_parsed(try_to_date(text, date_format), text, "date")
    return _require_parsed(
        when(
            text.rlike(rf"^{ISO_DATE_PATTERN}({ISO_TIME_PATTERN})?\z"),
            text.try_cast("date"),
        ),
        text,
        "date",
    )


def _require_parsed(parsed: Column, text: Column, label: str) -> Column:
    message = concat(lit(f"not a valid {label}: "), text)
    return when(parsed.isNull() & (trim(text) != ""), raise_error(message)).otherwise(
        parsed
    )


def _is_csv(spark: SparkSession, path: str) -> bool:
    name = path.rstrip("/").rpartition("/")[2].lower()
    return ".csv" in name or filesystem.last_match(spark, f"{path}/*.csv*") is not None


def _with_default_store_id(df: DataFrame) -> DataFrame:
    """A table without a store column describes a single series, store 0."""
    return (
        df
        if "store_id" in df.columns
        else df.withColumn("store_id", lit(0).cast("bigint"))
    )


def _read_input(
    spark: SparkSession,
    path: str,
    schema: dict[str, str],
    required_cols: list[str],
    options: Layout,
) -> DataFrame:
    """Read an input, then rename and cast to ``schema``; extra columns keep their source or inferred types.

    CSV is parsed once and materialized as Parquet, with dates parsed from the original strings. Invalid
    values therefore fail fast, and later scans benefit from column pruning and predicate pushdown.
    """
    is_csv = _is_csv(spark, path)
    df = read_csv(spark, path) if is_csv else read_raw(spark, path)
    df = require_columns(
        standardize_column_names(df, schema, options.columns), required_cols, path
    )
    if is_csv:
        datetime_cols = [
            name
            for name in df.columns
            if schema.get(name, "").startswith(("date", "timestamp"))
        ]
        parsed_df = df.withColumns(
            {
                name: _cast_column(name, "string", schema[name], options.date_format)
                for name in datetime_cols
            }
        )
        df = infer_types(
            _materialize_input(parsed_df, path),
            keep=[name for name, dtype in schema.items() if dtype == "string"],
        )

    mismatched_types = {
        name: dtype for name, dtype in df.dtypes if dtype != schema.get(name, dtype)
    }
    if mismatched_types.get("store_id") == "string":
        # Store IDs may be alphanumeric codes such as 'B12'.
        del mismatched_types["store_id"]
    typed_df = df.withColumns(
        {
            name: _cast_column(name, dtype, schema[name], options.date_format)
            for name, dtype in mismatched_types.items()
        }
    )
    return (
        _materialize_input(typed_df, path)
        if "string" in mismatched_types.values()
        else typed_df
    )


def _materialize_input(df: DataFrame, path: str) -> DataFrame:
    try:
        return materialize(df)
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise InputError(
            f"{path}: {error.getMessageParameters()['errorMessage']}"
        ) from error


def _cast_column(
    name: str, source_type: str, target_type: str, date_format: str | None
) -> Column:
    value = col(name)
    if target_type == "date" and not source_type.startswith("timestamp"):
        return parse_dates(trim(value.cast("string")), date_format)
    if source_type == "string":
        return _require_parsed(value.try_cast(target_type), value, name)
    if source_type in ("float", "double") or source_type.startswith("decimal"):
        # Convert NaN to null, and keep measures such as sales as doubles to avoid truncation.
        is_measure = target_type == "bigint" and not name.endswith("_id")
        return nanvl(value.cast("double"), lit(None)).cast(
            "double" if is_measure else target_type
        )
    return value.cast(target_type)
