"""Schemas of the six retail tables."""

from pyspark.sql import DataFrame

# Sales reports in arrival order. A higher report_id supersedes earlier reports for the same store-day.
STORE_HISTORY_SCHEMA = {
    "report_id": "bigint",
    "store_id": "bigint",
    "trade_date": "date",
    "sales": "bigint",
    "customers": "bigint",
    "is_open": "int",
    "promo": "int",
    "school_holiday": "int",
    "reported_at": "timestamp_ntz",
    "remark": "string",
}

# The store-days to predict, with their planned flags.
HORIZON_DAYS_SCHEMA = {
    "horizon_id": "bigint",
    "store_id": "bigint",
    "trade_date": "date",
    "is_open": "int",
    "promo": "int",
    "school_holiday": "int",
}

# Master data, one row per store.
STORE_PROFILES_SCHEMA = {
    "store_id": "bigint",
    "store_type": "string",
    "assortment": "string",
    "area_code": "string",
    "floor_space": "bigint",
    "competition_distance": "double",
    "notes": "string",
}

# Named holidays, listed for each area that observes them.
HOLIDAY_CALENDAR_SCHEMA = {
    "holiday_date": "date",
    "area_code": "string",
    "holiday_name": "string",
}

# Store-day forecasts delivered by planning systems.
ISSUED_FORECASTS_SCHEMA = {
    "store_id": "bigint",
    "trade_date": "date",
    "model_name": "string",
    "issued_on": "date",
    "predicted": "double",
}

# Uploaded CSV files, one row per line. Line 1 is the header, and file_id increases with upload order.
UPLOAD_LINES_SCHEMA = {
    "file_id": "bigint",
    "line_no": "bigint",
    "file_name": "string",
    "line_text": "string",
}


def to_ddl(schema: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(
        f"{quote_identifier(name)} {dtype}" for name, dtype in schema.items()
    )


def store_id_type(df: DataFrame) -> str:
    """Return the Spark type name of ``store_id``, which may be numeric or string."""
    return df.schema["store_id"].dataType.simpleString()


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"
