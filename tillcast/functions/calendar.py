"""Calendar features, labels and date arithmetic. Weekdays are numbered from 0 (Monday) to 6 (Sunday)."""

import datetime as dt
import math
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    cos,
    date_sub,
    datediff,
    dayofmonth,
    dayofyear,
    expr,
    get,
    last_day,
    lit,
    quarter,
    sin,
    weekday,
    weekofyear,
    year,
)

# Weekday and month labels used in reports.
DAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]
MONTH_NAMES = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]
SATURDAY = 5


def calendar_parts(date: Column | str = "trade_date") -> dict[str, Column]:
    """Extract seven integer date parts; ``weekofyear`` is the ISO week."""
    return {
        "year": year(date),
        "month": F.month(date),
        "day": dayofmonth(date),
        "dayofweek": weekday(date),
        "dayofyear": dayofyear(date),
        "weekofyear": weekofyear(date),
        "quarter": quarter(date),
    }


def cyclical_encoding(date: Column | str = "trade_date") -> dict[str, Column]:
    """Encode month, day and weekday as sine/cosine pairs, so that December is adjacent to January."""
    parts = calendar_parts(date)
    return {
        f"{part}_{name}": trig_fn(parts[part] * (2 * math.pi / period))
        for part, period in {"month": 12, "day": 31, "dayofweek": 7}.items()
        for name, trig_fn in {"sin": sin, "cos": cos}.items()
    }


def calendar_flags(date: Column | str = "trade_date") -> dict[str, Column]:
    """Return 0/1 flags for weekends and for the first and last day of the month."""
    return {
        "is_weekend": (weekday(date) >= SATURDAY).cast("int"),
        "is_month_start": (dayofmonth(date) == 1).cast("int"),
        "is_month_end": (datediff(last_day(date), date) == 0).cast("int"),
    }


def calendar_features(date: Column | str = "trade_date") -> dict[str, Column]:
    """Return all 16 calendar features: date parts, cyclical encodings and flags."""
    return calendar_parts(date) | cyclical_encoding(date) | calendar_flags(date)


def calendar_labels(date: Column | str = "trade_date") -> dict[str, Column]:
    """Return the English weekday and month names for a date."""
    return {
        "day_name": day_name(weekday(date)),
        "month_name": month_name(F.month(date)),
    }


def day_name(dayofweek: Column) -> Column:
    """Map 0-6 to 'Monday' through 'Sunday', and any other value to null."""
    return get(lit(DAY_NAMES), dayofweek)


def month_name(month: Column) -> Column:
    """Map 1-12 to 'Jan' through 'Dec', and any other value to null."""
    return get(lit(MONTH_NAMES), month - 1)


def days_before(date: dt.date | None, days: int) -> Column:
    """Return ``date`` minus ``days`` as a constant that allows predicate pushdown, or null if ``date`` is None."""
    return date_sub(lit(date).cast("date"), days)


def is_in_dates(column: str, dates: Collection[dt.date] | None) -> Column:
    """Check whether a date column's value is in ``dates``; None matches all dates."""
    if not dates:
        return lit(dates is None)
    # A single SQL string is much faster to build than thousands of literal columns.
    literals = ", ".join(f"DATE '{date}'" for date in dates)
    return expr(f"{column} IN ({literals})")


def week_start(date: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return date_sub(date, weekday(date))


def week_number(day_number: Column) -> Column:
    """Convert a day number to a week number: 1 for days 1 to 7, 2 for days 8 to 14, and 0 for days -6 to 0."""
    return ceil(day_number / 7).cast("int")
