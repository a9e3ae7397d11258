"""Detect a table's store, date and target columns by name."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from tillcast.errors import InputError

# Maps each role's standard column name to the substring used to detect it.
ROLE_MARKERS = {"store_id": "store", "trade_date": "date", "sales": "sale"}

# Common aliases for the other standard columns.
ALIASES = {"is_open": "open", "horizon_id": "id"}


def to_snake_case(name: str) -> str:
    """Convert a name to snake case: 'SchoolHoliday' and ' SCHOOL HOLIDAY' both become 'school_holiday'."""
    words = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name)
    return re.sub(r"\W+", "_", words).strip("_").lower()


def standardize_column_names(
    df: DataFrame,
    expected: Iterable[str] = tuple(ROLE_MARKERS),
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Rename columns to snake case and map the ``expected`` ones to their standard names.

    Entries in ``column_mapping`` (standard name to source name) take precedence, followed by columns
    that already have a standard name. Otherwise, each role is assigned to the first remaining column
    whose name contains its marker substring. Unmatched roles are skipped.
    """
    expected = list(expected)
    names = [to_snake_case(name) for name in df.columns]
    for standard_name, source_name in (column_mapping or {}).items():
        if standard_name in expected and to_snake_case(source_name) in names:
            renames = {
                standard_name: f"other_{standard_name}",
                to_snake_case(source_name): standard_name,
            }
            names = [renames.get(name, name) for name in names]
    for standard_name in expected:
        candidates = [
            name
            for name in names
            if name not in expected and _matches_standard_name(name, standard_name)
        ]
        if candidates and standard_name not in names:
            names[names.index(candidates[0])] = standard_name
    if len(set(names)) < len(names):
        raise InputError(f"column names differ only in spelling: {df.columns}")
    return df.toDF(*names)


def _matches_standard_name(name: str, standard_name: str) -> bool:
    if standard_name in ROLE_MARKERS:
        return ROLE_MARKERS[standard_name] in name
    return name == ALIASES.get(standard_name)
