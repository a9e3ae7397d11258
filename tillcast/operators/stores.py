"""Store master data and holidays: enrichment joins, categorical encoding and coverage checks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    lag,
    lit,
    nanvl,
    when,
)
from pyspark.sql.types import NumericType

from tillcast.errors import InputError
from tillcast.functions.text import normalize_label
from tillcast.operators.joins import join_by_store, lookup_join
from tillcast.operators.ordering import with_position
from tillcast.sources.schemas import store_id_type


def enrich_stores(rows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join profile columns and ``has_profile`` onto raw rows, which may be skewed by store.

    No rows are dropped or duplicated, provided there is one profile per store.
    """
    flagged_profiles = profiles.select(
        "store_id", lit(True).alias("has_profile"), *_get_attribute_columns(profiles)
    )
    enriched = lookup_join(
        rows, _prepare_profiles_for_join(flagged_profiles, rows), ["store_id"]
    )
    return enriched.select(
        *rows.columns, *_get_attribute_columns(flagged_profiles)
    ).fillna({"has_profile": False})


def with_store_measures(rows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join the numeric profile columns onto cleaned history or horizon rows."""
    measures = profiles.select("store_id", *get_numeric_attributes(profiles))
    return join_by_store(rows, _prepare_profiles_for_join(measures, rows))


def get_numeric_attributes(profiles: DataFrame) -> list[str]:
    """Return the names of the numeric profile columns."""
    return [
        name
        for name in _get_attribute_columns(profiles)
        if isinstance(profiles.schema[name].dataType, NumericType)
    ]


def _get_attribute_columns(profiles: DataFrame) -> list[str]:
    return [name for name in profiles.columns if name != "store_id"]


def _prepare_profiles_for_join(profiles: DataFrame, rows: DataFrame) -> DataFrame:
    """Check for a join key type mismatch or column name collisions with ``rows``, then replace NaN with null."""
    if (store_id_type(profiles) == "string") != (store_id_type(rows) == "string"):
        raise InputError("store ids are numbers in one input but text in another")
    existing_cols = {name.lower() for name in rows.columns}
    conflicting_cols = [
        name
        for name in _get_attribute_columns(profiles)
        if name.lower() in existing_cols
    ]
    if conflicting_cols:
        raise InputError(
            f"the store profiles repeat the column names {conflicting_cols}"
        )
    float_cols = [
        name for name, dtype in profiles.dtypes if dtype in ("float", "double")
    ]
    return profiles.withColumns({name: nanvl(name, lit(None)) for name in float_cols})


def with_area(
    rows: DataFrame, profiles: DataFrame, default: str | None = None
) -> DataFrame:
    """Add each store's ``area_code``, falling back to ``default`` when it is missing."""
    joined = join_by_store(rows, profiles.select("store_id", "area_code"))
    return joined if default is None else joined.fillna({"area_code": default})


def with_holidays(
    rows: DataFrame, profiles: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Add a 0/1 ``is_holiday`` flag and the distinct ``holiday_names`` for the store's area and date."""
    holiday_name = coalesce(normalize_label("holiday_name"), lit("unnamed"))
    area_holidays = holidays.groupBy(
        "area_code", col("holiday_date").alias("trade_date")
    ).agg(collect_set(holiday_name).alias("holiday_names"))
    return (
        with_area(rows, profiles)
        .join(area_holidays, ["area_code", "trade_date"], "left")
        .withColumn("is_holiday", col("holiday_names").isNotNull().cast("int"))
    )


def encode_categories(profiles: DataFrame, attributes: list[str]) -> DataFrame:
    """Label-encode string attributes, returning the normalised label and code per store and attribute.

    Each attribute's distinct labels are numbered alphabetically from 0, so the codes do not depend
    on row order or label frequency.
    """
    keys = ["attribute", "label"]
    labels = profiles.unpivot("store_id", attributes, *keys).withColumn(
        "label", normalize_label("label")
    )
    indexed_labels = with_position(
        labels.select(keys).dropna().distinct(), keys, "position"
    )
    offsets = indexed_labels.groupBy("attribute").agg(F.min("position").alias("start"))
    codes = indexed_labels.join(broadcast(offsets), "attribute").select(
        *keys, (col("position") - col("start")).cast("int").alias("code")
    )
    return lookup_join(labels, codes, keys).select("store_id", *keys, "code")


def compute_store_coverage(
    history: DataFrame, horizon: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Report each store's history date range, date gaps and presence in each of the three inputs."""
    prev_date = lag("trade_date").over(
        Window.partitionBy("store_id").orderBy("trade_date")
    )
    history_stats = (
        history.withColumn(
            "gap", coalesce(datediff("trade_date", prev_date) - 1, lit(0))
        )
        .groupBy("store_id")
        .agg(
            count("*").alias("clean_days"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            F.sum("gap").cast("int").alias("missing_days"),
            F.max("gap").alias("longest_gap"),
        )
    )
    horizon_counts = horizon.groupBy("store_id").agg(count("*").alias("horizon_rows"))
    profile_flags = profiles.select("store_id", lit(True).alias("has_profile"))
    in_history = col("clean_days") > 0
    in_horizon = col("horizon_rows") > 0
    coverage = (
        when(in_history & in_horizon, "both")
        .when(in_history, "history_only")
        .when(in_horizon, "horizon_only")
        .otherwise("neither")
    )
    return (
        history_stats.join(horizon_counts, "store_id", "full")
        .join(profile_flags, "store_id", "full")
        .fillna({"clean_days": 0, "horizon_rows": 0, "has_profile": False})
        .select(
            "store_id",
            "clean_days",
            "horizon_rows",
            "first_date",
            "last_date",
            "missing_days",
            "longest_gap",
            "has_profile",
            coverage.alias("coverage"),
        )
    )
