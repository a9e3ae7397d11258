"""Join strategies for skewed join keys."""

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    lit,
    octet_length,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from tillcast.sources.scratch import checkpoint

BROADCAST_BYTES = 64 * 1024 * 1024
MAX_HOT_KEYS = 10_000
FILTER_WORDS, FILTER_PROBES = 2**20, 3


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "left",
    broadcast_bytes: int = BROADCAST_BYTES,
    sparse: bool = False,
) -> DataFrame:
    """Left- or inner-join possibly skewed ``facts`` to a ``lookup`` with one row per key.

    The lookup is checkpointed and its size estimated. A small lookup is broadcast to avoid shuffling
    the facts; otherwise hot keys are joined separately from the rest. Set ``sparse`` when the fact
    rows are wide and mostly unmatched, to keep the unmatched rows out of the shuffle.
    """
    lookup = checkpoint(lookup)
    size_bytes = lookup.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    if size_bytes <= broadcast_bytes:
        return facts.join(broadcast(lookup), keys, how)
    return (filtered_join if sparse else split_hot_join)(facts, lookup, keys, how)


def filtered_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "left",
    words: int = FILTER_WORDS,
) -> DataFrame:
    """Join using a Bloom filter of the lookup's keys, shuffling only the fact rows that might match.

    The filter is broadcast as at most ``words`` rows of 64 bits. The default size gives a false
    positive rate of about 10% for ten million keys. More keys raise it without affecting the result.
    """
    if facts.select(keys).dtypes != lookup.select(keys).dtypes:
        # Equal values of different types have different hashes.
        return split_hot_join(facts, lookup, keys, how)
    key_hash = xxhash64(*keys)
    word_col = f"word_{uuid.uuid4().hex}"
    bits_col = f"bits_{uuid.uuid4().hex}"
    bit_positions = [
        shiftright(key_hash, 6 * probe).bitwiseAND(63).cast("int")
        for probe in range(FILTER_PROBES)
    ]
    mask = reduce(
        Column.bitwiseOR,
        [call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions],
    )
    word_index = shiftrightunsigned(key_hash, 32) % words
    bloom = broadcast(
        checkpoint(
            lookup.groupBy(word_index.alias(word_col)).agg(bit_or(mask).alias(bits_col))
        )
    )
    might_match = (word_index == col(word_col)) & (
        col(bits_col).bitwiseAND(mask) == mask
    )

    joined = split_hot_join(
        facts.join(bloom, might_match, "left_semi"), lookup, keys, how
    )
    if how == "inner":
        return joined
    return joined.unionByName(
        facts.join(bloom, might_match, "left_anti"), allowMissingColumns=True
    )


def split_hot_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "left",
    max_hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Use a broadcast join for the ``max_hot_keys`` most frequent keys and a shuffle join for the rest.

    The broadcast has at most ``max_hot_keys`` rows, and no shuffled key, including null, can exceed
    1 / ``max_hot_keys`` of the fact rows. Unlike salting, this also distributes exact duplicate rows.
    """
    key = struct(*keys)
    hot_key_col = f"hot_{uuid.uuid4().hex}"
    key_counts = facts.groupBy(key.alias(hot_key_col)).count()
    hot_keys_df = broadcast(
        checkpoint(key_counts.orderBy(desc("count")).limit(max_hot_keys).drop("count"))
    )
    is_hot = key == col(hot_key_col)

    hot_lookup = broadcast(lookup.join(hot_keys_df, is_hot, "left_semi"))
    broadcast_joined = facts.join(hot_keys_df, is_hot, "left_semi").join(
        hot_lookup, keys, how
    )
    shuffle_joined = facts.join(hot_keys_df, is_hot, "left_anti").join(
        lookup, keys, how
    )
    return broadcast_joined.unionByName(shuffle_joined)


def join_by_store(df: DataFrame, store_lookup: DataFrame) -> DataFrame:
    """Left-join store-day rows to a lookup with one row per store.

    Cleaned history has at most one row per store and date, so it needs no skew handling. Horizon
    rows are unique only by ``horizon_id`` and may be arbitrarily skewed toward one store.
    """
    if "horizon_id" in df.columns:
        return lookup_join(df, store_lookup, ["store_id"])
    return df.join(store_lookup, "store_id", "left")


def with_scalars(df: DataFrame, scalars_df: DataFrame) -> DataFrame:
    """Add the columns of ``scalars_df`` (at most one row) to every row using a scalar subquery."""
    subquery = scalars_df.select(struct("*")).scalar()
    return (
        df.withColumn("_scalars", subquery).select("*", "_scalars.*").drop("_scalars")
    )
