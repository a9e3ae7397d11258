"""Toxicity classifier trained with positive-unlabelled (PU) learning, without negative labels.

Unlabelled data contains toxic text at a known rate, the class prior. The risk on clean text is
therefore the risk on unlabelled text minus the prior-weighted risk on toxic text. This estimate is
constrained to be non-negative to prevent overfitting (Kiryo, Niu, du Plessis and Sugiyama, 2017).
Features are words, prefixes and suffixes that are over-represented in toxic text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from tillcast.llm.arrays import (
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
    to_struct_array,
    iter_text_slices,
)
from tillcast.llm.frames import map_texts, temp_column_name
from tillcast.llm.sampling import sample_values
from tillcast.llm.words import Words, character_features
from tillcast.sources.scratch import checkpoint

AFFIX_LENGTHS = (4, 5, 6, 7, 8)
SLICE_BYTES = 1024 * 1024
# Feature selection thresholds: document frequency in toxic texts, z-score and estimated precision.
MIN_TOXIC_TEXTS, MIN_Z, MIN_PURITY = 3, 3.0, 0.3
SHORT_TEXT_WORDS = 100
# Toxic text is rare, so false negatives cost more than false positives.
FALSE_NEGATIVE_COST = 3.0
STEPS = 400
LEARNING_RATE = 0.3
SPARSITY = 1e-5
RIDGE = 3e-5


@dataclass(frozen=True)
class _SparseMatrix:
    """A sparse matrix in coordinate (COO) format, with one row per text."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model over the feature hashes in ``features``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return _sigmoid(
            _build_design_matrix(texts, self.features).times(self.weights) + self.bias
        )


def train_toxicity(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    toxic_sample_size: int = 2000,
    unlabelled_sample_size: int = 8000,
    doc_id: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Train on up to ``toxic_sample_size`` toxic and ``unlabelled_sample_size`` unlabelled full texts.

    ``toxic_ids`` lists the ids of confirmed toxic documents; null, duplicate and unknown ids are
    ignored. ``prior`` is the fraction of toxic documents in all of ``docs``. Texts are deduplicated.
    If there are no confirmed toxic texts, the model predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must be between 0 and 1")
    matched_ids = checkpoint(
        toxic_ids.select(doc_id).distinct().join(docs.select(doc_id).distinct(), doc_id)
    )
    # Use an Arrow table because Spark would start a second pool of Python workers to convert a plain list.
    sampled_ids = pa.table(
        {doc_id: sample_values(matched_ids, col(doc_id), toxic_sample_size)}
    )
    toxic_docs = docs.join(
        broadcast(docs.sparkSession.createDataFrame(sampled_ids, matched_ids.schema)),
        doc_id,
        "left_semi",
    )
    toxic_texts = sample_values(
        checkpoint(toxic_docs.select(text)), col(text), toxic_sample_size
    )
    return fit_positive_unlabelled(
        toxic_texts, sample_values(docs, col(text), unlabelled_sample_size), prior
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score"
) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each full text; higher is more likely toxic. Null or empty texts score lowest."""

    def score_batch(texts: pa.Array) -> pa.StructArray:
        return to_struct_array(**{score: model.probabilities(texts)})

    return map_texts(docs, text, score_batch, f"{score} double")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float, text: str = "text"
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving the input schema."""
    score_col = temp_column_name()
    return (
        score_toxicity(docs, model, text, score_col)
        .filter(col(score_col) < threshold)
        .drop(score_col)
    )


def fit_positive_unlabelled(
    toxic: list[str], unlabelled: list[str], prior: float
) -> ToxicityModel:
    """Minimise the non-negative PU risk with Adam, keeping the weights sparse and non-negative."""
    prior = float(np.clip(prior, 1e-6, 1 - 1e-6))
    bias = np.log(prior / (1 - prior))
    if not toxic or not unlabelled:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), bias)
    features = _select_features(pa.array(toxic), pa.array(unlabelled), prior)
    design_matrix = _build_design_matrix(
        pa.array(toxic + unlabelled), features, 4 * SLICE_BYTES
    )

    parameters = np.append(np.zeros(len(features)), bias)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, STEPS + 1):
        margins = design_matrix.times(parameters[:-1]) + parameters[-1]
        _, margin_grad = non_negative_risk(
            margins[: len(toxic)], margins[len(toxic) :], prior
        )
        gradient = np.append(
            design_matrix.transposed_times(margin_grad)
            + SPARSITY
            + RIDGE * parameters[:-1],
            margin_grad.sum(),
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        step_size = (
            LEARNING_RATE
            * (1 - step / STEPS)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        parameters -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    nonzero = np.flatnonzero(parameters[:-1])
    return ToxicityModel(features[nonzero], parameters[nonzero], parameters[-1])


def non_negative_risk(
    toxic_margins: np.ndarray, unlabelled_margins: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Return the non-negative PU risk under the sigmoid loss, and its gradient with respect to the margins.

    If the estimated risk on clean text is negative, return the gradient of that term's negation instead.
    """
    toxic_probs = _sigmoid(toxic_margins)
    unlabelled_probs = _sigmoid(unlabelled_margins)
    toxic_risk = FALSE_NEGATIVE_COST * prior * (1 - toxic_probs.mean())
    clean_risk = unlabelled_probs.mean() - prior * toxic_probs.mean()
    toxic_grad = prior * toxic_probs * (1 - toxic_probs) / len(toxic_margins)
    unlabelled_grad = (
        unlabelled_probs * (1 - unlabelled_probs) / len(unlabelled_margins)
    )
    if clean_risk < 0:
        return toxic_risk, np.concatenate([toxic_grad, -unlabelled_grad])
    return toxic_risk + clean_risk, np.concatenate(
        [-(1 + FALSE_NEGATIVE_COST) * toxic_grad, unlabelled_grad]
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _count_features(
    texts: pa.Array, features: np.ndarray | None
) -> tuple[np.ndarray, ...]:
    """Count feature occurrences per text, using all observed features if ``features`` is None.

    Returns the features, three COO arrays (text index, feature index, count) and the word count per text.
    """
    words = Words(texts)
    vocab, word_ids = words.spellings()
    vocab_ids, hashes = character_features(vocab, AFFIX_LENGTHS)
    features = np.unique(hashes) if features is None else features
    columns = pc.index_in(hashes, pa.array(features))
    vocab_ids = vocab_ids[np.flatnonzero(columns.is_valid())]
    columns = columns.drop_null().to_numpy()
    columns = columns[np.argsort(vocab_ids, kind="stable")]
    sizes = np.bincount(vocab_ids, minlength=len(vocab))

    matched_positions = np.flatnonzero((sizes > 0)[word_ids])
    rows = np.searchsorted(words.offsets, matched_positions, side="right") - 1
    word_ids = word_ids[matched_positions]
    packed_keys = (
        np.repeat(rows, sizes[word_ids]) << 32
        | columns[concat_ranges(sizes_to_offsets(sizes)[word_ids], sizes[word_ids])]
    )
    packed_keys, counts = np.unique(packed_keys, return_counts=True)
    return (
        features,
        packed_keys >> 32,
        packed_keys & 2**32 - 1,
        counts,
        np.diff(words.offsets),
    )


def _build_design_matrix(
    texts: pa.Array, features: np.ndarray, max_bytes: int = 2**31
) -> _SparseMatrix:
    """Build a matrix of feature counts, length-normalised so chance matches do not accumulate in long texts."""
    parts, row_offset = [], 0
    for batch in iter_text_slices(texts, max_bytes):
        _, rows, columns, counts, word_counts = _count_features(batch, features)
        parts.append(
            (
                rows + row_offset,
                columns,
                counts / np.sqrt(1 + word_counts[rows] / SHORT_TEXT_WORDS),
            )
        )
        row_offset += len(batch)
    return _SparseMatrix(*map(np.concatenate, zip(*parts)), (len(texts), len(features)))


def _select_features(toxic: pa.Array, unlabelled: pa.Array, prior: float) -> np.ndarray:
    """Select features that are significantly more frequent in toxic texts and have enough estimated precision."""
    observed = [
        hashes[columns]
        for hashes, _, columns, _, _ in (
            _count_features(batch, None)
            for batch in iter_text_slices(toxic, SLICE_BYTES)
        )
    ]
    features, toxic_counts = np.unique(np.concatenate(observed), return_counts=True)
    features, toxic_counts = (
        features[toxic_counts >= MIN_TOXIC_TEXTS],
        toxic_counts[toxic_counts >= MIN_TOXIC_TEXTS],
    )
    batches = iter_text_slices(unlabelled, SLICE_BYTES)
    unlabelled_counts = sum(
        np.bincount(_count_features(batch, features)[2], minlength=len(features))
        for batch in batches
    )
    toxic_rate = toxic_counts / len(toxic)
    unlabelled_rate = unlabelled_counts / len(unlabelled)
    pooled_rate = (toxic_counts + unlabelled_counts) / (len(toxic) + len(unlabelled))
    std_error = np.sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / len(toxic) + 1 / len(unlabelled))
    )
    return features[
        (toxic_rate - unlabelled_rate > MIN_Z * std_error)
        & (prior * toxic_rate > MIN_PURITY * unlabelled_rate)
    ]
