"""Test the Kneser-Ney model against a reference implementation, plus its hash tables and sharded sums."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents,
    generate_text,
    rows,
    split,
)
from tillcast.llm.counting import BLOCK_SCHEMA, ShardedSum
from tillcast.llm.hash_arrays import MappedTable, shard_path, write_shard
from tillcast.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    load_language_model,
    score_perplexity,
    train_language_model,
)

START, END = 0, 1
TRAINING_TEXTS = (
    [generate_text(n % 45, 5 + 7 * n) for n in range(70)]
    + EDGE_CASE_TEXTS
    + ["ka ki ko"] * 3
)


class ReferenceKneserNey:
    """Pure-Python reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list, order: int):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.ngrams(text))
        }
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(ngram[1:] for ngram in self.counts[n + 1])
        self.followers = defaultdict(list)
        self.discounts = {}
        for n, counts in self.counts.items():
            for ngram, count in counts.items():
                self.followers[ngram[:-1]].append(count)
            t = Counter(counts.values())
            y = t[1] / (t[1] + 2 * t[2])
            estimated = [
                k - (k + 1) * y * t[k + 1] / t[k] if t[k] else 0 for k in (1, 2, 3)
            ]
            self.discounts[n] = [
                0,
                *(estimated if min(estimated) > 0 and t[4] else FALLBACK_DISCOUNTS),
            ]

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = [START] * (self.order - 1) + split(ascii_lower(text)) + [END]
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        backoff_prob = self.probability(ngram[1:])
        successor_counts = self.followers[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        if not successor_counts:
            return backoff_prob
        count = self.counts[len(ngram)][ngram]
        discount_mass = sum(discounts[min(c, 3)] for c in successor_counts)
        return (count - discounts[min(count, 3)] + discount_mass * backoff_prob) / sum(
            successor_counts
        )


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference(spark, order):
    texts = [
        *TRAINING_TEXTS[:4],
        *EDGE_CASE_TEXTS,
        generate_text(500, 60),
        "unseen words ka ki",
    ]
    reference = ReferenceKneserNey(TRAINING_TEXTS, order)
    model = train_language_model(make_documents(spark, TRAINING_TEXTS), order)
    unigrams = Counter(
        ngram[-1] for text in TRAINING_TEXTS for ngram in reference.ngrams(text)
    )
    assert (model.tokens, model.types) == (unigrams.total(), len(unigrams))
    assert model.discounts[0] != FALLBACK_DISCOUNTS or order == 1

    for text, row in zip(
        texts, rows(score_perplexity(make_documents(spark, texts), model)), strict=True
    ):
        ngrams = reference.ngrams(text)
        laplace_score = sum(
            math.log10((unigrams[ngram[-1]] + 1) / (model.tokens + model.types + 1))
            for ngram in ngrams
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(ngrams),
            sum(ngram[-1] in unigrams for ngram in ngrams),
        )
        assert row["score"] == pytest.approx(
            sum(math.log10(reference.probability(ngram)) for ngram in ngrams), rel=1e-10
        )
        assert row["unigram_score"] == pytest.approx(laplace_score, rel=1e-10)
        assert row["perplexity"] == pytest.approx(10 ** (-row["score"] / len(ngrams)))


def test_reference_probabilities_sum_to_one():
    reference = ReferenceKneserNey(
        TRAINING_TEXTS[:12] + ["ka ki"] * 3 + ["ko mo"] * 2 + ["na"] * 4, 3
    )
    for context in [(START, START), (START, "ka"), ("ka", "ki"), ("never", "seen")]:
        words = [*(ngram[0] for ngram in reference.counts[1]), "unknown"]
        assert sum(
            reference.probability((*context, word)) for word in words
        ) == pytest.approx(1)


def test_saved_model_scores_match_when_copied_to_executors(spark, tmp_path):
    docs = make_documents(spark, TRAINING_TEXTS[:20])
    model_dir = str(tmp_path / "a model")
    model = train_language_model(docs, folder=model_dir)
    assert load_language_model(spark, model_dir) == model
    assert rows(score_perplexity(docs, model, copy=True)) == rows(
        score_perplexity(docs, model)
    )


def test_empty_model_treats_all_tokens_as_unknown(spark):
    (row,) = rows(
        score_perplexity(
            make_documents(spark, ["a b"]),
            train_language_model(make_documents(spark, [])),
        )
    )
    assert (row["n_tokens"], row["n_known"], row["score"], row["unigram_score"]) == (
        3,
        0,
        0,
        0,
    )


def test_sharded_sum_partitions_and_aggregates_across_multiple_shuffles(spark):
    sharded_sum = ShardedSum(width=2, shards=11, fan_out=3)

    def build_tables(batches):
        for batch in batches:
            ids = batch["id"].to_numpy().astype(np.uint64)
            yield [ids % 50 << 40, ids % 3, ids << 33]

    def receive_sums(batches):
        for hashes, (key_a, key_b, sums) in sharded_sum.receive(batches):
            assert (hashes % 11 == TaskContext.get().partitionId()).all()
            yield pa.record_batch(
                [column.astype(np.int64) for column in (key_a, key_b, sums)],
                ["a", "b", "sum"],
            )

    blocks = spark.range(3000, numPartitions=4).mapInArrow(
        lambda batches: sharded_sum.send(build_tables(batches)), BLOCK_SCHEMA
    )
    actual = (
        sharded_sum.shuffle(blocks)
        .mapInArrow(receive_sums, "a long, b long, sum long")
        .collect()
    )
    assert sorted(actual) == sorted(
        (n % 50 << 40, n % 3, sum(range(n, 3000, 150)) << 33) for n in range(150)
    )


@pytest.mark.parametrize("size", [0, 1, 5000])
def test_mapped_table_returns_stored_values_and_zero_for_missing_keys(
    spark, tmp_path, size
):
    hashes = np.sort(
        np.random.default_rng(size).integers(0, 2**64, 2 * size, np.uint64)
    )
    values = np.arange(size, dtype=np.uint64) % 300 << 30 | 1
    write_shard(shard_path(f"file:{tmp_path}", 0), hashes[::2], [values])
    table = MappedTable(spark, f"file:{tmp_path}", shards=1, width=1)
    assert table.lookup(hashes[::2])[:, 0].tolist() == values.tolist()
    assert not table.lookup(
        np.append(hashes[1::2], np.array([0, 2**64 - 1], np.uint64))
    ).any()
