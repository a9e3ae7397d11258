"""NumPy and Arrow helpers for the ragged data that tasks work on."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the SplitMix64 finaliser."""
    shifted = values >> 30
    mixed = values ^ shifted
    for factor, shift in ((0xBF58476D1CE4E5B9, 27), (0x94D049BB133111EB, 31)):
        mixed *= factor
        mixed ^= np.right_shift(mixed, shift, out=shifted)
    return mixed


def row_hashes(columns: Sequence[np.ndarray]) -> np.ndarray:
    """A 64-bit hash of each row of unsigned columns; one to one for a single column."""
    hashes = np.full(len(columns[0]), 0x9E3779B97F4A7C15, np.uint64)
    for column in columns:
        hashes += column
        hashes = mix64(hashes)
    return hashes


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Non-negative integers in the smallest unsigned type that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of several successive groups starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_group_ids(sizes: np.ndarray) -> np.ndarray:
    """For each item of successive groups, the number of its group."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """``range(start, start + size)`` for each start and size, one after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    return np.flatnonzero(begins)


def group_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """The sum of each group of rows; zero for an empty group."""
    filled = np.flatnonzero(np.diff(offsets))
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    sums[filled] = np.add.reduceat(values, offsets[filled], dtype=dtype)
    return sums


def to_list_array(values: pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings without nulls, and the offsets of the strings in them."""
    _, offsets, data = (strings := strings.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def distinct(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct values, and each value's position among them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def iter_text_slices(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Successive runs of whole texts of about ``max_bytes``, at least one, with null as empty."""
    texts = texts.fill_null("")
    _, offsets = strings_to_buffers(texts)
    cuts = run_starts(offsets[:-1] // max_bytes)[1:].tolist()
    for start, end in zip([0, *cuts], [*cuts, len(texts)]):
        yield texts[start:end]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, rows: int
) -> Iterator[pa.Table]:
    """Batches sorted by ``key``, cut anew into tables of about ``rows`` rows that split no key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) > rows:
            table = pa.Table.from_batches(held)
            if cut := run_starts(table[key].to_numpy())[-1]:
                yield table.slice(0, cut)
                held = table.slice(cut).to_batches()
    if any(map(len, held)):
        yield pa.Table.from_batches(held)


class PackedSequences:
    """Sequences of unequal length laid out step by step, so that one array operation advances them all.

    Longer sequences come first in every step, so a step continues the first lanes of the one before.
    """

    def __init__(self, offsets: np.ndarray):
        sizes = np.diff(offsets)
        self.lane_of = np.argsort(np.argsort(-sizes, kind="stable"))
        self.bounds = sizes_to_offsets(len(sizes) - np.cumsum(np.bincount(sizes))[:-1])
        self.slots = self.bounds[concat_ranges(0, sizes)] + np.repeat(
            self.lane_of, sizes
        )

    def pack(self, items: np.ndarray) -> np.ndarray:
        packed = np.empty_like(items)
        packed[self.slots] = items
        return packed

    def steps(self, backward: bool = False) -> Iterator[tuple[int, int]]:
        """The start and end of each step in a packed array."""
        direction = -1 if backward else 1
        return zip(
            self.bounds.data[:-1][::direction], self.bounds.data[1:][::direction]
        )
