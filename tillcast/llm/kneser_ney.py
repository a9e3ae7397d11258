"""Perplexity scoring with an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

Each text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Spark
counts every n-gram in the training data without pruning. Each order takes one aggregation by hashed
key, which also emits the rows for the next lower order, so n-grams never need collecting by context.
Tasks write their counts as sorted hash arrays, which scoring memory-maps to avoid a shuffle.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from tillcast.llm.arrays import (
    group_sums,
    downcast_unsigned,
    sizes_to_offsets,
    concat_ranges,
    to_struct_array,
    row_hashes,
    iter_text_slices,
)
from tillcast.llm.counting import BLOCK_SCHEMA, Columns, ShardedSum
from tillcast.llm.frames import BATCH_BYTES, map_texts, null_to_empty, configure_workers
from tillcast.llm.hash_arrays import (
    MappedTable,
    shard_exists,
    shard_path,
    value_counts,
    write_shard,
)
from tillcast.llm.words import Words
from tillcast.session import get_parallelism
from tillcast.sources import filesystem
from tillcast.sources.scratch import create_scratch_folder

SHARD_TEXT_BYTES = 8 * 1024 * 1024
START_ID, FIRST_WORD_ID = 1, 2
FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
VOCABULARY_TABLE = "words"
SCORE_SCHEMA = (
    "n_tokens long, n_known long, unigram_score double, score double, perplexity double"
)


@dataclass(frozen=True)
class LanguageModel:
    """Metadata for a trained model: the path prefix of its tables and their summary statistics.

    The ``words`` table holds each token's count and id. Each ``<n>grams`` table holds n-gram counts.
    Below the highest order these are continuation counts (the number of distinct preceding tokens),
    and each n-gram also has context statistics: the total count of its successors and how many of them
    have a count of 1, 2, and 3 or more. ``empty_context`` holds those four statistics for the unigrams.
    """

    tables: str
    shards: int
    tokens: int
    types: int
    empty_context: list[int]
    discounts: list[list[float]]

    @property
    def order(self) -> int:
        return len(self.discounts)


def train_language_model(
    docs: DataFrame, order: int = 3, folder: str | None = None, text: str = "text"
) -> LanguageModel:
    """Train a model on all texts and save it to ``folder``, which defaults to the shared scratch space.

    A null or empty text counts as one end token, and rows are not deduplicated. With no input rows,
    the model contains only the unknown token and assigns it probability 1.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = docs.sparkSession
    configure_workers(spark)
    folder = folder or create_scratch_folder(spark)
    model_id = uuid.uuid4().hex
    table_prefix = filesystem.qualify_path(spark, f"{folder}/{model_id}")
    texts_df = docs.select(null_to_empty(text).alias("text"))
    text_bytes = texts_df.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
    num_shards = max(get_parallelism(spark), -(-text_bytes // SHARD_TEXT_BYTES))

    word_agg = ShardedSum(1, num_shards)
    blocks_df = texts_df.mapInArrow(
        lambda batches: word_agg.send(_count_words(batches)), BLOCK_SCHEMA
    )
    _force_evaluation(
        word_agg.shuffle(blocks_df).mapInArrow(
            partial(_write_vocabulary_shard, table_prefix, word_agg), BLOCK_SCHEMA
        )
    )

    top_order_agg = ShardedSum(order, num_shards)
    vocabulary = MappedTable(spark, f"{table_prefix}-{VOCABULARY_TABLE}", num_shards, 2)
    blocks_df = texts_df.mapInArrow(
        lambda batches: top_order_agg.send(_count_ngrams(vocabulary, order, batches)),
        BLOCK_SCHEMA,
    )
    for n in range(order, 0, -1):
        ngram_agg = ShardedSum(n, num_shards)
        blocks_df = ngram_agg.shuffle(blocks_df).mapInArrow(
            partial(_write_ngram_shard, table_prefix, ngram_agg), BLOCK_SCHEMA
        )
    _force_evaluation(blocks_df)

    vocab_stats, *ngram_stats = _summarize_tables(
        spark, table_prefix, num_shards, order
    )
    if vocab_stats.total != ngram_stats[-1].total or bool(vocab_stats.total) != bool(
        text_bytes
    ):
        raise RuntimeError(
            f"the counts in {table_prefix} are incomplete; all executors must share that folder"
        )
    unigrams = ngram_stats[0]
    empty_context = [
        unigrams.total,
        unigrams.n1,
        unigrams.n2,
        unigrams.seen - unigrams.n1 - unigrams.n2,
    ]
    discounts = [
        _estimate_discounts(row.n1, row.n2, row.n3, row.n4) for row in ngram_stats
    ]
    model = LanguageModel(
        table_prefix,
        num_shards,
        vocab_stats.total,
        vocab_stats.seen,
        empty_context,
        discounts,
    )
    filesystem.write_json_atomic(
        spark, f"{folder}/model.json", asdict(model) | {"tables": model_id}
    )
    return model


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    metadata = filesystem.read_json(spark, f"{folder}/model.json")
    return LanguageModel(
        **metadata
        | {"tables": filesystem.qualify_path(spark, f"{folder}/{metadata['tables']}")}
    )


def score_perplexity(
    docs: DataFrame, model: LanguageModel, text: str = "text", copy: bool = False
) -> DataFrame:
    """Add each text's total log10 probability as ``score``, along with its per-token ``perplexity``.

    Also adds ``n_tokens``, ``n_known`` (in-vocabulary tokens) and ``unigram_score``, a baseline with
    add-one smoothing. A null or empty text counts as one end token. A model on a mounted file system
    is memory-mapped in place. For any other storage, or if ``copy`` is set, Spark copies it to each executor.
    """
    tables = [
        MappedTable(
            docs.sparkSession, f"{model.tables}-{table}", model.shards, width, copy
        )
        for table, width in _table_widths(model.order).items()
    ]

    def perplexity(texts: pa.Array) -> pa.StructArray:
        tokens = _TokenBatch(texts)
        counts, type_ids = tables[0].lookup(row_hashes([tokens.hashes])).T
        offsets = sizes_to_offsets(tokens.sizes)
        score = group_sums(
            np.log10(_token_probabilities(model, tables[1:], tokens, type_ids)), offsets
        )
        unigram_log_probs = np.log10((counts + 1.0) / (model.tokens + model.types + 1))
        return to_struct_array(
            n_tokens=tokens.sizes,
            n_known=group_sums((counts > 0)[tokens.types], offsets, np.int64),
            unigram_score=group_sums(unigram_log_probs[tokens.types], offsets),
            score=score,
            perplexity=10 ** (-score / tokens.sizes),
        )

    return map_texts(docs, text, perplexity, SCORE_SCHEMA, 2 * BATCH_BYTES)


class _TokenBatch:
    """A tokenized batch of texts. ``types`` indexes into ``hashes``, which has one entry per distinct token."""

    def __init__(self, texts: pa.Array):
        words = Words(pc.ascii_lower(texts))
        unique_tokens, types = words.distinct()
        end_token = b""
        unique_tokens = [*np.asarray(unique_tokens.cast(pa.large_binary())), end_token]
        self.hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_tokens), np.uint64
        )
        self.types = np.insert(types, words.offsets[1:], len(unique_tokens) - 1)
        self.sizes = np.diff(words.offsets) + 1

    def padded(self, type_ids: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids with ``order - 1`` start tokens before each text, and the non-padding positions."""
        offsets = sizes_to_offsets(self.sizes + order - 1)
        positions = concat_ranges(offsets[:-1] + order - 1, self.sizes)
        ids = np.full(offsets[-1], START_ID, downcast_unsigned(type_ids).dtype)
        ids[positions] = type_ids[self.types]
        return ids, positions


def _token_probabilities(
    model: LanguageModel,
    ngram_tables: list[MappedTable],
    tokens: _TokenBatch,
    type_ids: np.ndarray,
) -> np.ndarray:
    """Compute each token's probability by interpolating successive orders, starting from a uniform distribution.

    The n-gram ending at each position is reused as the context for the next position.
    """
    ids, positions = tokens.padded(type_ids, model.order)
    type_indices = np.full(len(ids), len(type_ids))
    type_indices[positions] = tokens.types
    rows = (
        ngram_tables[0]
        .lookup(row_hashes([downcast_unsigned(np.append(type_ids, START_ID))]))
        .take(type_indices, axis=0)
    )

    probability = np.full(len(ids), 1 / (model.types + 1))
    total, backoff_mass = _context_mass(
        np.array([model.empty_context]), model.discounts[0]
    )
    for n, discounts in enumerate(model.discounts, 1):
        discounted_counts = (
            rows[:, 0] - np.array([0, *discounts])[np.minimum(rows[:, 0], 3)]
        )
        np.divide(
            discounted_counts + backoff_mass * probability,
            total,
            out=probability,
            where=total > 0,
        )
        if n < model.order:
            total, backoff_mass = (
                np.roll(mass, 1) for mass in _context_mass(rows, model.discounts[n])
            )
            rows = ngram_tables[n].lookup(
                row_hashes([np.roll(ids, lag) for lag in range(n, -1, -1)])
            )
    return probability[positions]


def _context_mass(
    rows: np.ndarray, discounts: list[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each context's total successor count and the discounted mass reserved for the lower order."""
    total, n1, n2, n3_plus = rows.T[-4:]
    return total, discounts[0] * n1 + discounts[1] * n2 + discounts[2] * n3_plus


def _estimate_discounts(*counts_of_counts: int) -> list[float]:
    """Estimate discounts for counts of 1, 2, and 3 or more, using fixed values if there is no valid estimate."""
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    base = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    discounts = [
        k - (k + 1) * base * counts_of_counts[k] / counts_of_counts[k - 1]
        for k in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _table_widths(order: int) -> dict[str, int]:
    return {VOCABULARY_TABLE: 2} | {
        f"{n}grams": 1 if n == order else 5 for n in range(1, order + 1)
    }


def _iter_token_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[_TokenBatch]:
    return (
        _TokenBatch(chunk)
        for batch in batches
        for chunk in iter_text_slices(batch["text"], 2 * BATCH_BYTES)
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    for tokens in _iter_token_batches(batches):
        yield [
            tokens.hashes,
            downcast_unsigned(np.bincount(tokens.types, minlength=len(tokens.hashes))),
        ]


def _write_vocabulary_shard(
    tables: str, words: ShardedSum, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign token ids and write one vocabulary shard.

    Ids follow frequency rank and are interleaved across shards, so frequent tokens get small, compressible ids.
    """
    shard_id = TaskContext.get().partitionId()
    for hashes, (_, counts) in words.receive(batches):
        ranks = np.argsort(np.argsort(-counts.astype(np.int64), kind="stable"))
        ids = downcast_unsigned(FIRST_WORD_ID + ranks * words.shards + shard_id)
        write_shard(
            shard_path(f"{tables}-{VOCABULARY_TABLE}", shard_id),
            hashes,
            [counts, ids],
            check_bits=64,
        )
    return iter(())


def _count_ngrams(
    vocabulary: MappedTable, order: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    for tokens in _iter_token_batches(batches):
        ids, positions = tokens.padded(
            vocabulary.lookup(row_hashes([tokens.hashes]))[:, 1], order
        )
        yield [
            *(ids[positions - lag] for lag in reversed(range(order))),
            np.ones(len(positions), np.uint8),
        ]


def _write_ngram_shard(
    tables: str, level: ShardedSum, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one n-gram shard and emit partial continuation counts and context statistics for the next lower order."""
    n = level.width
    for hashes, columns in level.receive(batches):
        write_shard(
            shard_path(f"{tables}-{n}grams", TaskContext.get().partitionId()),
            hashes,
            columns[n:],
        )
        if n > 1:
            *ids, counts = (column[columns[n] > 0] for column in columns[: n + 1])
            zeros = np.zeros(len(counts), np.uint8)
            count_indicators = [
                mask.view(np.uint8) for mask in (counts == 1, counts == 2, counts > 2)
            ]
            suffixes = [*ids[1:], zeros + 1, zeros, zeros, zeros, zeros]
            contexts = [*ids[:-1], zeros, counts, *count_indicators]
            yield from ShardedSum(n - 1, level.shards).send([suffixes, contexts])


def _summarize_tables(
    spark: SparkSession, tables: str, num_shards: int, order: int
) -> list[Row]:
    """Return each table's total count and counts of counts, writing an empty file for any missing shard."""
    widths = _table_widths(order)
    metrics = ["total", "seen", "n1", "n2", "n3", "n4"]

    def summarize_shard(table: str, shard_id: int) -> dict:
        uri = shard_path(f"{tables}-{table}", shard_id)
        if not shard_exists(uri):
            write_shard(
                uri, np.zeros(0, np.uint64), [np.zeros(0, np.uint8)] * widths[table]
            )
        values, frequencies = value_counts(uri, widths[table])
        counts = values[:, 0]
        terms = [counts, counts > 0, *(counts == k for k in (1, 2, 3, 4))]
        return {"table": table} | {
            name: int(frequencies @ term) for name, term in zip(metrics, terms)
        }

    def summarize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_id in batch["id"].to_pylist():
                yield pa.RecordBatch.from_pylist(
                    [summarize_shard(table, shard_id) for table in widths]
                )

    schema = "table string, " + ", ".join(f"{name} long" for name in metrics)
    shard_stats_df = spark.range(num_shards).mapInArrow(summarize_partition, schema)
    rows = (
        shard_stats_df.groupBy("table")
        .agg(*[F.sum(name).alias(name) for name in metrics])
        .collect()
    )
    return sorted(rows, key=lambda row: list(widths).index(row.table))


def _force_evaluation(df: DataFrame) -> None:
    df.write.format("noop").mode("append").save()
