"""Read-only lookup tables from 64-bit hashes to rows of counts, stored as sorted arrays that workers memory-map.

Each shard is an Arrow file with four arrays. ``directory`` holds the start offset of each prefix of
the sorted hashes, so the leading bits are stored only once, and ``checks`` holds the bits after the
prefix. Rows of counts have low cardinality, so they are dictionary-encoded as ``codes`` into ``values``.
"""

import uuid
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from tillcast.llm.arrays import (
    distinct,
    downcast_unsigned,
    sizes_to_offsets,
    row_hashes,
    run_starts,
)

MAX_OPEN_SHARDS = 8192


def shard_path(folder: str, shard_id: int) -> str:
    return f"{folder}/{shard_id:06d}.arrow"


def write_shard(
    uri: str, hashes: np.ndarray, columns: list[np.ndarray], check_bits: int = 32
) -> None:
    """Write ascending ``hashes`` and their values. The write is atomic, so task retries are safe.

    With 32 ``check_bits`` the lookup false positive rate is about 1 in 500 million; with 64 it is zero.
    """
    prefix_bits = max(len(hashes).bit_length() - 3, 1)
    unique_row_hashes, codes = distinct(pa.array(row_hashes(columns)))
    unique_indices = np.zeros(len(unique_row_hashes), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    arrays = {
        "directory": downcast_unsigned(
            sizes_to_offsets(
                np.bincount(
                    (hashes >> 64 - prefix_bits).astype(np.int64),
                    minlength=2**prefix_bits,
                )
            )
        ),
        "checks": (hashes << prefix_bits >> 64 - check_bits).astype(
            f"u{check_bits // 8}"
        ),
        "codes": downcast_unsigned(codes),
        "values": np.stack(
            [column[unique_indices] for column in columns], axis=1
        ).ravel(),
    }
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(a)], a)
            for name, a in arrays.items()
        }
    )
    fs, path = _resolve_filesystem(uri)
    fs.create_dir(path.rpartition("/")[0])
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write_batch(batch)
    fs.move(temp_path, path)


def shard_exists(uri: str) -> bool:
    fs, path = _resolve_filesystem(uri)
    return fs.get_file_info(path).is_file


def value_counts(uri: str, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's distinct rows of ``width`` values and the number of hashes that map to each."""
    fs, path = _resolve_filesystem(uri)
    with fs.open_input_file(path) as source:
        arrays = _read_arrays(source)
    return arrays["values"].reshape(-1, width).astype(np.int64), np.bincount(
        arrays["codes"]
    )


class MappedTable:
    """Memory-mapped lookup table over a folder of shards, for use in tasks.

    All processes on a machine share the mapped pages. A folder on a mounted file system is mapped in
    place. For any other storage, or if ``copy`` is set, Spark copies it to each executor.
    """

    def __init__(
        self, spark: SparkSession, uri: str, shards: int, width: int, copy: bool = False
    ):
        self.uri = uri
        self.shards = shards
        self.width = width
        self.copied = copy or not uri.startswith("file:")
        self.mapped: dict[int, dict[str, np.ndarray]] = {}
        if self.copied:
            spark.sparkContext.addFile(_escape_uri(uri), recursive=True)

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return one row of values per hash, in the narrowest dtype that fits. Missing hashes get zeros."""
        result = np.zeros((len(hashes), self.width), np.uint8)
        shard_ids = downcast_unsigned(hashes % self.shards)
        order = np.argsort(shard_ids, kind="stable")
        for row_indices in np.split(order, run_starts(shard_ids[order]))[1:]:
            arrays = self._map(int(shard_ids[row_indices[0]]))
            hits, positions = _search_hashes(
                arrays["directory"], arrays["checks"], hashes[row_indices]
            )
            values = arrays["values"].reshape(-1, self.width)
            result = result.astype(
                np.promote_types(result.dtype, values.dtype), copy=False
            )
            result[row_indices[hits]] = values.take(arrays["codes"][positions], axis=0)
        return result

    def _map(self, shard_id: int) -> dict[str, np.ndarray]:
        if shard_id not in self.mapped:
            if len(self.mapped) == MAX_OPEN_SHARDS:
                self.mapped.popitem()
            folder = (
                SparkFiles.get(self.uri.rpartition("/")[2])
                if self.copied
                else self.uri.removeprefix("file:")
            )
            with pa.memory_map(shard_path(folder, shard_id)) as source:
                self.mapped[shard_id] = _read_arrays(source)
        return self.mapped[shard_id]


def _search_hashes(
    directory: np.ndarray, checks: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search each hash's prefix bucket and return the input indices and shard positions of the matches."""
    prefix_bits = (len(directory) - 1).bit_length() - 1
    prefixes = (hashes >> 64 - prefix_bits).astype(np.int64)
    low = directory[prefixes].astype(np.int64)
    high = directory[prefixes + 1].astype(np.int64) - 1
    candidates = np.flatnonzero(low <= high)
    low, high = low[candidates], high[candidates]
    targets = (hashes[candidates] << prefix_bits >> 64 - 8 * checks.itemsize).astype(
        checks.dtype
    )
    for power in reversed(range(int((high - low).max(initial=0)).bit_length())):
        probe = np.minimum(low + 2**power, high)
        low += (probe - low) * (checks[probe] <= targets)
    hits = np.flatnonzero(checks[low] == targets)
    return candidates[hits], low[hits]


def _read_arrays(source: pa.NativeFile) -> dict[str, np.ndarray]:
    batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def _resolve_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    return arrow_fs.FileSystem.from_uri(_escape_uri(uri.replace("s3a://", "s3://", 1)))


def _escape_uri(uri: str) -> str:
    return quote(uri, safe=":/@")
