"""Column expressions for CSV parsing, strict type conversion and report formatting."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    concat,
    format_number,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    replace,
    split,
    trim,
    when,
)

# One RFC 4180 field: quoted, with inner quotes doubled, or free of quotes and commas. Possessive
# quantifiers never backtrack, so a line of any length is matched in linear time and constant stack space.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def split_csv_fields(line: Column) -> Column:
    """Split a CSV line into raw fields, keeping quotes. Return null if the line is null or has invalid quoting."""
    terminated = concat(line, lit(","))
    return when(~line.contains('"'), split(line, ",")).when(
        terminated.rlike(rf"\A(?:{_FIELD_PATTERN},)++\z"),
        regexp_extract_all(terminated, lit(f"({_FIELD_PATTERN}),")),
    )


def csv_value(field: Column) -> Column:
    """Unquote a field from ``split_csv_fields``, then trim surrounding spaces."""
    unquoted = field.substr(lit(2), length(field) - 2)
    return trim(
        when(field.startswith('"'), replace(unquoted, lit('""'), lit('"'))).otherwise(
            field
        )
    )


def parse_count(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint. Return null for anything else, including signed values."""
    return when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format, year 1 or later. Return null for anything else."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def normalize_label(text: Column | str) -> Column:
    """Trim and lowercase a label. Return null if the result is empty."""
    return nullif(lower(trim(text)), lit(""))


def format_measure(value: Column, decimals: int = 0) -> Column:
    """Format a number with comma thousands separators and half-even rounding."""
    return format_number(bround(value, decimals), decimals)
