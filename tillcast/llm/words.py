"""Words of a batch of texts and their hashed character features, for use inside tasks."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillcast.llm.arrays import (
    distinct,
    mix64,
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
    strings_to_buffers,
    strings_from_buffers,
)

NOT_WHITE_SPACE = np.array([byte not in b" \t\n\v\f\r" for byte in range(256)])
HASH_BASE = 0x2545F4914F6CDD1D


class Words:
    """The runs of ``word_bytes`` in texts. Text ``i`` has the words ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray = NOT_WHITE_SPACE):
        self.data, self.bounds = strings_to_buffers(texts)
        self.inside = np.frombuffer(
            self.data.tobytes().translate(word_bytes.tobytes()), bool
        )
        joined = np.zeros(len(self.data) + 1, bool)
        joined[1:-1] = self.inside[1:] & self.inside[:-1]
        joined[self.bounds] = False
        self.starts = np.flatnonzero(self.inside & ~joined[:-1])
        self.ends = np.flatnonzero(self.inside & ~joined[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.bounds)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """The distinct words, and each word's position among them."""
        return distinct(
            strings_from_buffers(
                self.data[self.inside], sizes_to_offsets(self.ends - self.starts)
            )
        )

    def spellings(self) -> tuple[pa.Array, np.ndarray]:
        """Like ``distinct``, with each word reduced to its lower-case letters and their accents."""
        words, word_ids = self.distinct()
        letters = pc.replace_substring_regex(
            pc.utf8_lower(words), r"^\PL+|[^\pL\pM]+", ""
        )
        spellings, spelling_ids = distinct(letters)
        return spellings, spelling_ids[word_ids]

    def code_points(self, positions: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Byte positions as positions in code points within the numbered texts."""
        trailing = np.flatnonzero(self.data & 0xC0 == 0x80)
        origins = self.bounds[texts]
        return (
            positions
            - origins
            - (
                np.searchsorted(trailing, positions)
                - np.searchsorted(trailing, origins)
            )
        )


def character_features(
    words: pa.Array, affixes: Sequence[int], ngrams: Sequence[int] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """The position of a word and a 64-bit hash for each of its features.

    The whole words come first, in order. Then follow prefixes and suffixes with the lengths
    ``affixes``, and character n-grams with the lengths ``ngrams``.
    """
    marked = pc.binary_join_element_wise("<", words.cast(pa.string()), ">", "")
    points = np.frombuffer(
        strings_to_buffers(marked)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    offsets = sizes_to_offsets(pc.utf8_length(marked).to_numpy())
    starts = offsets[:-1]
    ends = offsets[1:]
    sizes = np.diff(offsets) - 2

    # A polynomial hash of any substring is a difference of prefix sums, shifted back to position zero.
    sums = np.zeros(len(points) + 1, np.uint64)
    np.cumsum(
        points * np.cumprod(np.full(len(points), HASH_BASE, np.uint64)), out=sums[1:]
    )
    shift_back = np.cumprod(np.full(len(points), pow(HASH_BASE, -1, 2**64), np.uint64))
    owners, hashes = [], []

    def add(owner: np.ndarray, start: np.ndarray, size: np.ndarray | int) -> None:
        owners.append(owner.astype(np.int32))
        hashes.append(mix64((sums[start + size] - sums[start]) * shift_back[start]))

    add(np.arange(len(words)), starts, sizes + 2)
    for size in affixes:
        long_enough = np.flatnonzero(sizes >= size)
        add(long_enough, starts[long_enough], size + 1)
        add(long_enough, ends[long_enough] - size - 1, size + 1)
    for size in ngrams:
        counts = np.maximum(sizes - size + 1, 0)
        add(sizes_to_group_ids(counts), concat_ranges(starts + 1, counts), size)
    return np.concatenate(owners), np.concatenate(hashes)
