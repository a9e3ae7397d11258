"""Sum large numbers of small integer rows by key, shuffling them through Spark as compressed blocks.

A table is a list of unsigned columns: the first ``width`` form the key and the rest are summed.
Each row costs about four bytes of shuffle data, a fraction of the cost of a Spark row. Rows are
pre-aggregated on the map side, so a hot key contributes only one row per block.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tillcast.llm.arrays import downcast_unsigned, row_hashes, run_starts

Columns = list[np.ndarray]

BLOCK_SCHEMA = "task int, widths binary, block binary"
BUFFER_ROWS = 1_000_000


@dataclass(frozen=True)
class ShardedSum:
    """Distributed sum by key that routes each key to partition ``hash % shards``.

    Each task writes to at most ``fan_out`` partitions, which keeps blocks large. Higher shard counts
    take additional shuffle rounds, each of which narrows the shard range and aggregates again.
    """

    width: int
    shards: int
    fan_out: int = 512

    def send(
        self, tables: Iterable[Columns], stage: int = 0
    ) -> Iterator[pa.RecordBatch]:
        """Pre-aggregate tables and encode them as ``BLOCK_SCHEMA`` rows. Runs inside a task."""
        buffered: list[Columns] = []
        for table in tables:
            buffered.append(table)
            if sum(len(columns[0]) for columns in buffered) >= BUFFER_ROWS:
                yield self._deal(*self._sum(buffered), self._spans()[stage])
                buffered = []
        if buffered:
            yield self._deal(*self._sum(buffered), self._spans()[stage])

    def shuffle(self, blocks_df: DataFrame) -> DataFrame:
        """Shuffle the blocks produced by ``send`` to their target partitions, ready for ``receive``."""
        for stage in range(1, len(self._spans())):
            blocks_df = blocks_df.repartitionById(self.shards, "task").mapInArrow(
                lambda batches, stage=stage: self.send(_decode_blocks(batches), stage),
                BLOCK_SCHEMA,
            )
        return blocks_df.repartitionById(self.shards, "task")

    def receive(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, Columns]]:
        """Yield the shard's sorted key hashes and aggregated rows, or nothing if it is empty. Runs inside a task."""
        if tables := list(_decode_blocks(batches)):
            aggregated = self._sum(tables)
            tables.clear()
            yield aggregated

    def _spans(self) -> list[int]:
        """Return, for each shuffle round, the size of the contiguous shard range a row is routed to."""
        spans = [1]
        while spans[0] * self.fan_out < self.shards:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def _sum(self, tables: list[Columns]) -> tuple[np.ndarray, Columns]:
        columns = [np.concatenate(chunks) for chunks in zip(*tables)]
        hashes = row_hashes(columns[: self.width])
        order = np.argsort(hashes)
        starts = run_starts(hashes[order])
        first_rows = order[starts]
        run_ends = np.roll(starts, -1) - 1
        sums = [
            _delta_encode(np.cumsum(column[order], dtype=np.uint64)[run_ends])
            for column in columns[self.width :]
        ]
        return (
            hashes[first_rows],
            [column[first_rows] for column in columns[: self.width]] + sums,
        )

    def _deal(self, hashes: np.ndarray, columns: Columns, span: int) -> pa.RecordBatch:
        """Encode one block per target partition.

        Rows are sorted by the first column, which is delta-encoded. Each byte plane is compressed separately.
        """
        groups = hashes % self.shards // span
        order = _lexsort_indices(groups, columns[0])
        groups, (first_column, *other_columns) = downcast_unsigned(groups)[order], (
            column[order] for column in columns
        )
        starts = run_starts(groups)
        deltas = np.diff(first_column, prepend=first_column[:1])
        deltas[starts] = first_column[starts]
        columns = [downcast_unsigned(deltas), *other_columns]
        planes = [
            plane.copy()
            for column in columns
            for plane in column.view(np.uint8).reshape(-1, column.itemsize).T
        ]

        compressor = zstandard.ZstdCompressor(level=1)
        partition_id = TaskContext.get().partitionId()
        blocks = []
        for start, end in pairwise([*starts.tolist(), len(order)]):
            stream = compressor.compressobj(len(planes) * (end - start))
            chunks = []
            for plane in planes:
                chunks += [
                    stream.compress(plane[start:end]),
                    stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
                ]
            first_shard = int(groups[start]) * span
            blocks.append(
                {
                    "task": first_shard
                    + hash((partition_id, first_shard))
                    % min(span, self.shards - first_shard),
                    "widths": bytes(column.itemsize for column in columns),
                    "block": b"".join([*chunks, stream.flush()]),
                }
            )
        schema = pa.schema(
            {"task": pa.int32(), "widths": pa.binary(), "block": pa.binary()}
        )
        return pa.RecordBatch.from_pylist(blocks, schema)


def _lexsort_indices(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    """Return the indices that sort by ``major``, then ``minor``.

    If both keys and the row index fit in 64 bits, they are packed into one integer, which sorts much faster.
    """
    major_bits, minor_bits = (
        int(column.max(initial=0)).bit_length() for column in (major, minor)
    )
    row_bits = len(major).bit_length()
    if major_bits + minor_bits + row_bits > 64:
        return np.lexsort((minor, downcast_unsigned(major)))
    packed = (major << minor_bits | minor) << row_bits | np.arange(
        len(major), dtype=np.uint64
    )
    packed.sort()
    return (packed & 2**row_bits - 1).view(np.int64)


def _delta_encode(sorted_values: np.ndarray) -> np.ndarray:
    return downcast_unsigned(
        np.diff(sorted_values, prepend=sorted_values.dtype.type(0))
    )


def _decode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    decompressor = zstandard.ZstdDecompressor()
    for batch in batches:
        for widths, block in zip(
            batch["widths"].to_pylist(), batch["block"].to_pylist()
        ):
            planes = np.frombuffer(decompressor.decompress(block), np.uint8).reshape(
                sum(widths), -1
            )
            deltas, *other_columns = (
                np.stack(list(column_planes), axis=1)
                .view(f"u{len(column_planes)}")
                .ravel()
                for column_planes in np.split(planes, np.cumsum(list(widths))[:-1])
            )
            yield [
                downcast_unsigned(np.cumsum(deltas, dtype=np.uint64)),
                *other_columns,
            ]
