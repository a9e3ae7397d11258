"""Test SimHash fingerprints, edges and connected components against brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents,
    generate_text,
    rows,
    split,
)
from tillcast.llm.arrays import rebatch_by_key
from tillcast.llm.components import connected_components, to_star_edges
from tillcast.llm.simhash import (
    find_near_duplicate_edges,
    find_near_duplicate_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)


def fingerprint(text: str | None) -> int:
    words = split(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    adjacency = (
        np.bitwise_count(
            fingerprints.view(np.uint64)[:, None] ^ fingerprints.view(np.uint64)
        )
        <= max_distance
    )
    labels = np.arange(len(fingerprints))
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1), labels
    ):
        labels = new_labels
    return labels


def make_clustered_fingerprints(count: int) -> np.ndarray:
    """Return sorted, distinct fingerprints, each generated by flipping a few bits of an earlier one."""
    rng = random.Random(count)
    fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    return np.unique(np.array(fingerprints, np.uint64).view(np.int64))


def test_near_duplicate_groups_match_brute_force(spark):
    base_words = generate_text(1, 400).split()
    variants = [
        " ".join([*base_words[:i], "other", *base_words[i + 1 :]])
        for i in range(0, 400, 20)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *variants,
        *(generate_text(n, 30) for n in range(10)),
        " ".join(base_words).upper(),
        generate_text(3, 30),
    ]
    fingerprints = np.array(list(map(fingerprint, texts)), np.uint64)
    expected = brute_force_components(fingerprints, 2)
    assert len(set(expected)) < len(set(fingerprints))

    actual = rows(near_duplicate_groups(make_documents(spark, texts)))
    assert [row["fingerprint"] % 2**64 for row in actual] == fingerprints.tolist()
    assert [row["component_id"] for row in actual] == expected.tolist()
    assert [row["group_size"] for row in actual] == np.bincount(expected)[
        expected
    ].tolist()


@pytest.mark.parametrize("max_distance", [0, 1, 2, 5])
def test_pivot_pruning_keeps_all_near_duplicate_pairs(max_distance):
    fingerprints = make_clustered_fingerprints(500)
    bits = fingerprints.view(np.uint64)
    left, right = np.nonzero(
        np.triu(np.bitwise_count(bits[:, None] ^ bits) <= max_distance, 1)
    )
    actual = zip(
        *find_near_duplicate_pairs(
            np.zeros(len(fingerprints)), fingerprints, max_distance
        )
    )
    assert sorted(tuple(sorted(pair)) for pair in actual) == list(
        zip(fingerprints[left], fingerprints[right])
    )


@pytest.mark.parametrize("max_distance, cell_rows", [(2, 30), (3, 150)])
def test_splitting_oversized_cells_preserves_components(spark, max_distance, cell_rows):
    fingerprints = make_clustered_fingerprints(1500)
    edges = find_near_duplicate_edges(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})),
        max_distance,
        cell_rows,
    ).toArrow()
    roots = dict(
        zip(
            *to_star_edges(edges["node"].to_numpy(), edges["parent"].to_numpy())
            .to_pydict()
            .values()
        )
    )
    expected = fingerprints[brute_force_components(fingerprints, max_distance)]
    assert [
        roots.get(value, value) for value in fingerprints.tolist()
    ] == expected.tolist()


def test_connected_components_of_chain_and_star_across_partitions(spark):
    chain = random.Random(2).sample(range(300), 300)
    pairs = [*zip(chain, chain[1:]), *((5000, leaf) for leaf in range(1000, 1400))]
    edges = spark.createDataFrame(
        pa.table({"node": list(map(max, pairs)), "parent": list(map(min, pairs))})
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        actual = connected_components(edges).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(actual) == [(n, 0) for n in range(1, 300)] + [
        (n, 1000) for n in [*range(1001, 1400), 5000]
    ]


def test_rebatch_splits_on_key_boundaries():
    batches = pa.table({"key": [1, 1, 1, 1, 1, 2, 2, 3, 3]}).to_batches(2)
    assert [
        table["key"].to_pylist() for table in rebatch_by_key(batches, "key", 2)
    ] == [[1] * 5, [2, 2], [3, 3]]


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    a, b, c, d = (generate_text(n, 50) for n in range(4))
    input_rows = [
        (7, a),
        (3, a.upper()),
        (None, a),
        (5, b),
        (5, b),
        (5, c),
        (None, d),
        (None, d),
        (9, None),
        (8, ""),
    ]
    ids, texts = map(list, zip(*input_rows))
    docs = make_documents(spark, texts, doc_id=ids)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(3, a.upper()), *sorted([(5, b), (5, c)]), (8, ""), (None, d)]
    assert [
        (row["doc_id"], row["text"]) for row in rows(deduplicated, "doc_id", "text")
    ] == expected
