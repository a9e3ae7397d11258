"""Near-duplicate detection using SimHash (Charikar, 2002) and pivot distance tables.

A pivot is a reference fingerprint. If two fingerprints are within ``k`` bits, their Hamming distances
to any pivot differ by at most ``k``. Distances to many pivots are precomputed, a pair is pruned as
soon as one distance differs by more, and only the remaining candidates are compared exactly.

Pivot distances also partition the work. If the bits are split into ``k + 1`` bands, a near-duplicate
pair matches on at least one, and so has equal coordinates (distances relative to the zero pivot) for
all pivots within that band. Those coordinates form a cell key. Oversized cells are split recursively
on their remaining bits, which bounds the group size per task without losing any edges.
"""

import itertools
import random
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    create_map,
    explode,
    lit,
    struct,
    xxhash64,
)

from tillcast.llm.arrays import (
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
    to_struct_array,
    rebatch_by_key,
)
from tillcast.llm.components import EDGE_SCHEMA, connected_components, to_star_edges
from tillcast.llm.frames import map_texts, temp_column_name, with_lookup
from tillcast.llm.words import Words
from tillcast.sources.scratch import checkpoint

SEED = 42
TABLE_PIVOTS = 32
CELL_PIVOTS = 6
MAX_CELL_ROWS = 2048
ROWS_PER_BATCH = 100_000
MAX_DISTANCE = 12


def with_fingerprints(
    docs: DataFrame, shingle_size: int = 3, text: str = "text"
) -> DataFrame:
    """Add a signed 64-bit SimHash ``fingerprint`` of each full text.

    A bit is set if it is set in the XXH64 of more than half of the word shingles, counting duplicates,
    after ASCII lowercasing. A text with fewer than ``shingle_size`` words forms a single shingle.
    Null texts and texts without words get zero.
    """

    def compute_simhash(texts: pa.Array) -> pa.StructArray:
        return to_struct_array(
            fingerprint=_majority_bits(*_shingle_hashes(texts, shingle_size))
        )

    return map_texts(docs, text, compute_simhash, "fingerprint long", 1024 * 1024)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = 3,
    max_distance: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``fingerprint``, ``component_id`` and ``group_size``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. The component id
    is the smallest non-null id in the component. Rows with duplicate ids count as separate documents.
    """
    input_df = docs.select(col(doc_id).alias("doc_id"), col(text).alias("text"))
    fingerprints = checkpoint(with_fingerprints(input_df, shingle_size).drop("text"))
    nodes = checkpoint(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("id"), count("*").alias("size")
        )
    )

    components = connected_components(
        find_near_duplicate_edges(nodes.select("fingerprint"), max_distance)
    )
    members = nodes.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = members.withColumn("key", coalesce("parent", "fingerprint"))
    group_stats = struct(F.min("id").alias("id"), F.sum("size").alias("size"))
    groups = (
        members.groupBy("key").agg(group_stats.alias("value")).filter("value.size > 1")
    )
    group_lookup = with_lookup(
        members, col("key"), groups, "value", "inner"
    ).withColumn("key", col("fingerprint"))
    return with_lookup(fingerprints, col("fingerprint"), group_lookup, "group").select(
        "doc_id",
        "fingerprint",
        coalesce("group.id", "doc_id").alias("component_id"),
        coalesce("group.size", lit(1)).alias("group_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 3,
    max_distance: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate each near-duplicate group, keeping the row with the smallest id (nulls last).

    Ties are broken by text hash. If both id and text are equal, one row is kept arbitrarily.
    """
    id_col = col(doc_id)
    row_key = struct(
        id_col.isNull().alias("unnamed"),
        id_col.alias("id"),
        xxhash64(text).alias("hash"),
    )
    keyed_docs = docs.select(row_key.alias("doc_id"), col(text).alias("text"))
    groups = near_duplicate_groups(keyed_docs, shingle_size, max_distance)
    canonical_count = count_if(col("doc_id") == col("component_id"))
    duplicate_keys = (
        groups.filter("group_size > 1")
        .groupBy(col("doc_id").alias("key"))
        .agg(canonical_count.alias("value"))
    )
    duplicate_keys = checkpoint(duplicate_keys.filter("value != 1"))

    temp_col = temp_column_name()
    deduplicated = (
        with_lookup(docs, row_key, duplicate_keys, temp_col, sparse=True)
        .filter(col(temp_col).isNull())
        .drop(temp_col)
    )
    tied_keys = duplicate_keys.filter("value > 1")
    if not tied_keys.count():
        return deduplicated
    tied_docs = with_lookup(
        docs, row_key, tied_keys, temp_col, "inner", sparse=True
    ).withColumn(temp_col, row_key)
    return deduplicated.union(tied_docs.dropDuplicates([temp_col]).drop(temp_col))


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_cell_rows: int = MAX_CELL_ROWS
) -> DataFrame:
    """Return edges from ``node`` to a smaller ``parent`` with the same connectivity as the near-duplicate pairs.

    ``fingerprints`` must contain distinct ``fingerprint`` values. Each task emits a spanning forest
    of the pairs it finds rather than every pair.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "cell", ROWS_PER_BATCH):
            yield to_star_edges(
                *find_near_duplicate_pairs(
                    table["cell"].to_numpy(),
                    table["fingerprint"].to_numpy(),
                    max_distance,
                )
            )

    cells = _partition_into_cells(
        fingerprints, max_distance + 1, max(max_cell_rows, 2**max_distance)
    )
    return (
        cells.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(search_partition, EDGE_SCHEMA)
    )


def find_near_duplicate_pairs(
    cells: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right fingerprints of all pairs that share a cell and are within ``max_distance``."""
    pivots = np.random.default_rng(SEED).integers(0, 2**64, TABLE_PIVOTS, np.uint64)
    order = np.lexsort(
        (np.bitwise_count(fingerprints.view(np.uint64) ^ pivots[0]), cells)
    )
    cells = cells[order]
    bits = fingerprints[order].view(np.uint64)
    first_dist, *other_dists = (
        np.bitwise_count(bits ^ pivot).astype(np.int8) for pivot in pivots
    )

    # Each cell is sorted by distance to the first pivot, so a row's scan stops at its first out-of-range neighbour.
    matches = [np.zeros((2, 0), np.uint64)]
    rows = np.arange(len(bits))
    for gap in itertools.count(1):
        rows = rows[rows + gap < len(bits)]
        rows = rows[
            (cells[rows + gap] == cells[rows])
            & (first_dist[rows + gap] - first_dist[rows] <= max_distance)
        ]
        if not len(rows):
            return tuple(np.concatenate(matches, axis=1).view(np.int64))
        candidates = rows
        for dist in other_dists:
            candidates = candidates[
                np.abs(dist[candidates + gap] - dist[candidates]) <= max_distance
            ]
            if not len(candidates):
                break
        pairs = np.stack([bits[candidates], bits[candidates + gap]])
        matches.append(pairs[:, np.bitwise_count(pairs[0] ^ pairs[1]) <= max_distance])


def _partition_into_cells(
    fingerprints: DataFrame, num_bands: int, max_cell_rows: int
) -> DataFrame:
    """Assign fingerprints to cells of at most ``max_cell_rows`` rows so every near-duplicate pair shares a cell."""
    rng = random.Random(SEED)
    pending = fingerprints.select(
        "fingerprint", lit(0).alias("cell"), _signed_long_literal(0).alias("settled")
    )
    masks, finished = [0], []
    while True:
        cells = _split_cells(pending, masks, num_bands, rng)
        sizes = cells.groupBy(struct("cell", "settled").alias("key")).agg(
            count("*").alias("value")
        )
        oversized = checkpoint(sizes.filter(col("value") > max_cell_rows))
        masks = [
            mask % 2**64
            for mask in oversized.agg(collect_set("key.settled")).first()[0]
        ]
        if not masks:
            return reduce(DataFrame.unionByName, [*finished, cells]).drop("settled")
        cells = checkpoint(
            with_lookup(cells, struct("cell", "settled"), oversized, "size")
        )
        finished.append(cells.filter("size IS NULL").drop("size"))
        pending = cells.filter("size IS NOT NULL")


def _split_cells(
    cells: DataFrame, masks: list[int], num_bands: int, rng: random.Random
) -> DataFrame:
    """Split each cell into child cells. A cell covers the pairs that match on the bits in its ``settled`` mask."""

    def build_child_masks(parent_mask: int) -> Column:
        free_bits = [1 << bit for bit in range(64) if not parent_mask >> bit & 1]
        band_masks = (
            [sum(free_bits[band::num_bands]) for band in range(num_bands)]
            if len(free_bits) >= num_bands
            else [0]
        )
        return array(
            *[_signed_long_literal(parent_mask | band_mask) for band_mask in band_masks]
        )

    def project_on_random_pivot() -> Column:
        pivot = _signed_long_literal(rng.getrandbits(64)).bitwiseAND(col("settled"))
        return bit_count(col("fingerprint").bitwiseXOR(pivot)) - bit_count(
            "fingerprint"
        )

    child_masks = create_map(
        *[
            column
            for mask in masks
            for column in (_signed_long_literal(mask), build_child_masks(mask))
        ]
    )
    exploded = cells.select(
        "fingerprint", "cell", explode(child_masks[col("settled")]).alias("settled")
    )
    return exploded.withColumn(
        "cell",
        xxhash64(
            "cell", "settled", *[project_on_random_pivot() for _ in range(CELL_PIVOTS)]
        ),
    )


def _signed_long_literal(unsigned: int) -> Column:
    return lit(unsigned - (unsigned >> 63 << 64)).cast("long")


def _shingle_hashes(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles and the shingle count per text."""
    words = Words(pc.ascii_lower(texts))
    word_lengths = words.ends - words.starts
    word_counts = np.diff(words.offsets)
    joined = np.insert(
        words.data[words.inside], np.cumsum(word_lengths), ord(" ")
    ).tobytes()
    offsets = sizes_to_offsets(word_lengths + 1)
    counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    first_words = concat_ranges(words.offsets[:-1], counts)
    starts = offsets[first_words]
    ends = (
        offsets[first_words + np.repeat(np.minimum(word_counts, shingle_size), counts)]
        - 1
    )
    digest = xxhash.xxh64_intdigest
    hashes = (
        digest(joined[start:end], SEED) for start, end in zip(starts.data, ends.data)
    )
    return np.fromiter(hashes, "<u8", len(starts)), counts


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute the bitwise majority of each text's hashes from a histogram for each of the eight byte positions."""
    byte_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
    bin_offsets = 256 * sizes_to_group_ids(counts)
    bit_counts = [
        np.bincount(bin_offsets + values, minlength=256 * len(counts)).reshape(-1, 256)
        @ byte_bits
        for values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(
        2 * np.hstack(bit_counts) > counts[:, None], bitorder="little"
    ).view("<i8")
