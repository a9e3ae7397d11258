"""Parsing and schema inference for uploaded CSV files with varying headers, stored one line per row.

Lines are joined to their header metadata and parsed without grouping by file, so the number of
tasks scales with the file size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    col,
    count,
    explode,
    get,
    lit,
    nullif,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from tillcast.functions.text import (
    split_csv_fields,
    csv_value,
    parse_count,
    parse_iso_date,
)
from tillcast.operators.joins import lookup_join
from tillcast.settings import STORE_DAY_KEYS
from tillcast.sources.roles import ROLE_MARKERS

# Column types from narrowest to widest; a column is inferred as the widest type any value requires.
TYPES = ["empty", "bigint", "double", "string"]


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each parseable header with its text, field names and the zero-based index of every role."""

    def find_field_index(pattern: str) -> Column:
        matches = transform("names", lambda name: name.rlike(f"(?i){pattern}"))
        return (nullif(array_position(matches, True), lit(0)) - 1).cast("int")

    return (
        lines.filter(col("line_no") == 1)
        .select("file_id", col("line_text").alias("header"))
        .withColumn(
            "names",
            _evaluate_once(transform(split_csv_fields(col("header")), csv_value)),
        )
        .filter(col("names").isNotNull())
        .withColumn("width", size("names"))
        .withColumns(
            {
                f"{role}_at": find_field_index(pattern)
                for role, pattern in ROLE_MARKERS.items()
            }
        )
    )


def _parse_data_lines(
    lines: DataFrame, header_metadata: DataFrame, how: str
) -> DataFrame:
    joined = lookup_join(
        lines.filter(col("line_no") != 1), header_metadata, ["file_id"], how
    )
    return joined.withColumn(
        "fields", _evaluate_once(split_csv_fields(col("line_text")))
    )


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a single-row generator so that downstream filters do not re-evaluate it."""
    return explode(array(expr))


def parse_uploads(lines: DataFrame) -> DataFrame:
    """Parse each data line, adding a ``status`` and, when it is 'ok', the store, date and sales.

    Other statuses name the first failed check: 'no_roles' for an invalid header, 'malformed' for bad
    quoting or a wrong field count, then 'bad_store', 'bad_date' and 'bad_sales'.
    """
    parsers = {
        "store_id": parse_count,
        "trade_date": parse_iso_date,
        "sales": parse_count,
    }
    header_metadata = (
        _parse_headers(lines)
        .select("file_id", "width", *[f"{role}_at" for role in parsers])
        .dropna()
    )
    parsed_cols = [
        parse(csv_value(get("fields", f"{role}_at"))).alias(role)
        for role, parse in parsers.items()
    ]
    status = (
        when(col("width").isNull(), "no_roles")
        .when(~array_size("fields").eqNullSafe(col("width")), "malformed")
        .when(col("store_id").isNull(), "bad_store")
        .when(col("trade_date").isNull(), "bad_date")
        .when(col("sales").isNull(), "bad_sales")
        .otherwise("ok")
    )
    return (
        _parse_data_lines(lines, header_metadata, "left")
        .withColumn("values", _evaluate_once(struct(*parsed_cols)))
        .select("*", "values.*")
        .withColumn("status", status)
        .withColumns({role: when(col("status") == "ok", col(role)) for role in parsers})
        .select(*lines.columns, "status", *parsers)
    )


def infer_schema_and_roles(lines: DataFrame) -> DataFrame:
    """Return one row per header field with its roles and the type inferred from all its file's well-formed lines."""
    headers = _parse_headers(lines)
    value = col("value")
    narrowest_type = (
        when(value.rlike(r"\A-?[0-9]{1,18}\z"), TYPES.index("bigint"))
        .when(value.rlike(r"\A-?[0-9]++(\.[0-9]++)?\z"), TYPES.index("double"))
        .otherwise(TYPES.index("string"))
    )
    field_stats = (
        _parse_data_lines(lines, headers.select("file_id", "header", "width"), "inner")
        .filter(
            (col("line_text") != col("header")) & (array_size("fields") == col("width"))
        )
        .select("file_id", posexplode("fields").alias("position", "field"))
        .withColumn("value", csv_value(col("field")))
        .filter(value != "")
        .groupBy("file_id", "position")
        .agg(count("*").alias("filled"), F.max(narrowest_type).alias("type"))
    )
    position = col("position")
    return (
        headers.select("*", posexplode("names").alias("position", "field_name"))
        .join(field_stats, ["file_id", "position"], "left")
        .fillna({"filled": 0, "type": TYPES.index("empty")})
        .select(
            "file_id",
            (position + 1).alias("field_position"),
            "field_name",
            position.eqNullSafe(col("store_id_at")).alias("is_store"),
            position.eqNullSafe(col("trade_date_at")).alias("is_date"),
            position.eqNullSafe(col("sales_at")).alias("is_target"),
            "filled",
            lit(TYPES)[col("type")].alias("inferred_type"),
        )
    )


def get_latest_changes(parsed_lines: DataFrame) -> DataFrame:
    """Return the latest valid record for each store-day, by ``file_id`` and then ``line_no``."""
    return (
        parsed_lines.filter(col("status") == "ok")
        .groupBy(*STORE_DAY_KEYS)
        .agg(F.max(struct("file_id", "line_no", "sales")).alias("change"))
        .select(*STORE_DAY_KEYS, "change.*")
    )
