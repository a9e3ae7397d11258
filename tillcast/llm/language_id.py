"""Word-level language identification for code-switched text using a linear-chain conditional random field (CRF).

Word features are hashed affixes and character n-grams, the spelling, and lexicon membership by
language. Transition weights model dependencies between adjacent labels (Lafferty, McCallum and
Pereira, 2001). Only document-level labels are available, so training sequences concatenate short
segments from different documents. This yields word-level labels and synthetic language switches.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, length, lit, pmod, substring, xxhash64

from tillcast.llm.arrays import (
    PackedSequences,
    group_sums,
    to_list_array,
    mix64,
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
    to_struct_array,
    run_starts,
)
from tillcast.llm.frames import map_texts
from tillcast.llm.sampling import sample_by_label
from tillcast.llm.words import Words, character_features

UNDETERMINED = "und"
AFFIXES, NGRAMS = (1, 2, 3, 4), (1, 2, 3)
BUCKETS = 2**18
MIN_LEXICON_PASSAGES = 3
STEPS = 200
RUNS_PER_STEP = 240
RUNS_PER_SEQUENCE = 3
LONGEST_RUN = 16
LEARNING_RATE = 0.1
PREDICTION_SLICE_BYTES = 24 * 1024 * 1024
PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start: long, end: long, lang: string, n_words: long>>"


@dataclass
class LanguageCRF:
    """CRF model with weights per language and feature bucket, transition weights and a lexicon.

    ``lexicon`` holds word hashes. ``listings`` holds a hash of the set of languages for each of those words.
    """

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: np.ndarray
    listings: np.ndarray

    def features(self, spellings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the spelling index and hash bucket of each extracted feature."""
        spelling_ids, hashes = character_features(spellings, AFFIXES, NGRAMS)
        lexicon_indices = pc.index_in(hashes[: len(spellings)], pa.array(self.lexicon))
        matched_ids = np.flatnonzero(lexicon_indices.is_valid()).astype(np.int32)
        hashes = np.concatenate(
            [hashes, self.listings[lexicon_indices.drop_null().to_numpy()]]
        )
        return np.concatenate([spelling_ids, matched_ids]), (hashes & BUCKETS - 1).view(
            np.int64
        )

    def emissions(
        self, word_indices: np.ndarray, buckets: np.ndarray, num_words: int
    ) -> np.ndarray:
        """Return the exponentiated feature sums per word and language, scaled to a maximum of 1 per word."""
        logits = np.stack(
            [np.bincount(word_indices, row[buckets], num_words) for row in self.weights]
        )
        return np.ascontiguousarray(np.exp(logits - logits.max(axis=0)).T)

    def label_words(self, texts: pa.Array) -> pa.StructArray:
        words = Words(texts)
        spellings, spelling_ids, positions, offsets = _extract_words_with_letters(words)
        emissions = self.emissions(*self.features(spellings), len(spellings))
        marginals, _ = forward_backward(
            emissions, spelling_ids, offsets, self.transitions
        )

        sizes = np.diff(offsets)
        expected_counts = group_sums(marginals, offsets)
        language_names = pa.array([*self.languages, UNDETERMINED])
        predicted = language_names.take(
            np.where(sizes > 0, expected_counts.argmax(axis=1), len(self.languages))
        )
        scores = np.minimum(expected_counts.max(axis=1) / np.maximum(sizes, 1), 1)

        labels = marginals.argmax(axis=1)
        doc_indices = sizes_to_group_ids(sizes)
        span_starts = run_starts(doc_indices * len(self.languages) + labels)
        span_lengths = np.diff(span_starts, append=len(labels))
        spans = to_struct_array(
            start=words.code_points(
                words.starts[positions[span_starts]], doc_indices[span_starts]
            ),
            end=words.code_points(
                words.ends[positions[span_starts + span_lengths - 1]],
                doc_indices[span_starts],
            ),
            lang=language_names.take(labels[span_starts]),
            n_words=span_lengths,
        )
        return to_struct_array(
            lang_pred=predicted,
            score=np.where(pc.equal(predicted, UNDETERMINED), 0.0, scores),
            spans=to_list_array(spans, np.searchsorted(span_starts, offsets)),
        )


def train_language_crf(
    docs: DataFrame,
    passages_per_language: int = 1000,
    passage_chars: int = 1200,
    lang_col: str = "lang",
    text_col: str = "text",
    seed: int = 42,
) -> LanguageCRF:
    """Train a CRF on up to ``passages_per_language`` distinct passages per language.

    Each passage starts at a hash-derived offset and has at most ``passage_chars`` characters. Rows with
    a null language or no letters are skipped. If no rows remain, the model always predicts ``und``.
    """
    num_starts = greatest(length(text_col) - passage_chars + 1, lit(1))
    passage = substring(
        text_col, (pmod(xxhash64(text_col), num_starts) + 1).cast("int"), passage_chars
    )
    sample = sample_by_label(
        docs.filter(col(text_col).rlike(r"\p{L}")),
        col(lang_col),
        passage,
        passages_per_language,
    )
    languages = list(sample) or [UNDETERMINED]
    passages = pa.array(
        [item for items in sample.values() for item in items], pa.string()
    )
    passage_labels = sizes_to_group_ids(
        np.array([len(items) for items in sample.values()], np.int64)
    )

    spellings, spelling_ids, _, offsets = _extract_words_with_letters(Words(passages))
    model = LanguageCRF(
        languages,
        np.zeros((len(languages), BUCKETS), np.float32),
        np.zeros((len(languages), len(languages))),
        *_build_lexicon(spellings, spelling_ids, offsets, passage_labels),
    )
    if len(spelling_ids):
        _fit_crf(
            model,
            spellings,
            spelling_ids,
            offsets,
            passage_labels,
            np.random.default_rng(seed),
        )
    return model


def identify_languages(
    docs: DataFrame, model: LanguageCRF, text_col: str = "text"
) -> DataFrame:
    """Predict the language of every word that contains a letter, without truncating the text.

    Adds ``lang_pred`` (the language with the largest expected fraction of words, with ties broken by
    name), ``score`` (that fraction) and ``spans`` (runs of words in one language, as end-exclusive
    code point offsets). Null texts and texts without letters get ``und`` with score 0.
    """
    return map_texts(
        docs,
        text_col,
        model.label_words,
        PREDICTION_SCHEMA,
        PREDICTION_SLICE_BYTES // (len(model.languages) + 1),
    )


def forward_backward(
    emissions: np.ndarray,
    emission_indices: np.ndarray,
    offsets: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-word label marginals and expected transition counts.

    Word ``i`` has the positive potentials ``emissions[emission_indices[i]]``; ``offsets`` marks sequence boundaries.
    """
    packed = PackedSequences(offsets)
    transition_potentials = np.exp(transitions)
    ones = np.ones_like(transitions)
    potentials = emissions.take(packed.pack(emission_indices), axis=0)
    forward, previous = np.ones_like(potentials), None
    for start, end in packed.steps():
        current = forward[start:end]
        scaled = potentials[start:end]
        if start:
            np.dot(previous[: end - start], transition_potentials, out=current)
        scaled /= (current * scaled).dot(ones)
        current *= scaled
        previous = current

    transition_sums = np.zeros_like(transition_potentials)
    next_potentials = potentials[:0]
    for start, end in packed.steps(backward=True):
        continuing = slice(start, start + len(next_potentials))
        transition_sums += forward[continuing].T.dot(next_potentials)
        backward = next_potentials.dot(transition_potentials.T)
        forward[continuing] *= backward
        potentials[continuing] *= backward
        next_potentials = potentials[start:end]
    return (
        forward.take(packed.slots, axis=0, out=potentials, mode="clip"),
        transition_sums * transition_potentials,
    )


def _extract_words_with_letters(
    words: Words,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct spellings, plus the spelling ids, positions and per-text offsets of words with a letter."""
    spellings, spelling_ids = words.spellings()
    positions = np.flatnonzero(
        (pc.binary_length(spellings).to_numpy() > 0)[spelling_ids]
    )
    return (
        spellings,
        spelling_ids[positions],
        positions,
        np.searchsorted(positions, words.offsets),
    )


def _build_lexicon(
    spellings: pa.Array,
    spelling_ids: np.ndarray,
    offsets: np.ndarray,
    passage_labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return word and language-set hashes for words in at least ``MIN_LEXICON_PASSAGES`` passages of a language."""
    vocab_size = max(len(spellings), 1)
    passage_ids, passage_spelling_ids = np.divmod(
        np.unique(sizes_to_group_ids(np.diff(offsets)) * vocab_size + spelling_ids),
        vocab_size,
    )
    entries, passage_counts = np.unique(
        passage_labels[passage_ids] * vocab_size + passage_spelling_ids,
        return_counts=True,
    )
    labels, frequent_ids = np.divmod(
        entries[passage_counts >= MIN_LEXICON_PASSAGES], vocab_size
    )
    language_hashes = np.zeros(len(spellings), np.uint64)
    np.add.at(language_hashes, frequent_ids, mix64(labels.astype(np.uint64) + 1))
    frequent_ids = np.flatnonzero(language_hashes)
    return (
        character_features(spellings.take(frequent_ids), ())[1],
        language_hashes[frequent_ids],
    )


def _fit_crf(
    model: LanguageCRF,
    spellings: pa.Array,
    spelling_ids: np.ndarray,
    offsets: np.ndarray,
    passage_labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Maximize the conditional likelihood with AdaGrad, sampling new synthetic sequences at each step."""
    word_indices, buckets = model.features(spellings)
    buckets = buckets[np.argsort(word_indices, kind="stable")]
    feature_counts = np.bincount(word_indices)
    feature_offsets = sizes_to_offsets(feature_counts)
    sizes = np.diff(offsets)
    weight_sq_grads = np.ones_like(model.weights)
    transition_sq_grads = np.ones_like(model.transitions)
    for _ in range(STEPS):
        passage_ids = rng.choice(np.flatnonzero(sizes), RUNS_PER_STEP)
        lengths = np.minimum(
            rng.integers(1, LONGEST_RUN + 1, RUNS_PER_STEP), sizes[passage_ids]
        )
        batch = spelling_ids[
            concat_ranges(
                offsets[passage_ids] + rng.integers(sizes[passage_ids] - lengths + 1),
                lengths,
            )
        ]
        labels = np.repeat(passage_labels[passage_ids], lengths)
        sequence_offsets = sizes_to_offsets(lengths)[::RUNS_PER_SEQUENCE]
        positions = np.arange(len(batch))

        word_indices, batch_buckets = (
            sizes_to_group_ids(feature_counts[batch]),
            buckets[concat_ranges(feature_offsets[batch], feature_counts[batch])],
        )
        emission_grad, transition_grad = forward_backward(
            model.emissions(word_indices, batch_buckets, len(batch)),
            positions,
            sequence_offsets,
            model.transitions,
        )
        emission_grad[positions, labels] -= 1
        non_start_positions = np.delete(positions, sequence_offsets[:-1])
        np.subtract.at(
            transition_grad,
            (labels[non_start_positions - 1], labels[non_start_positions]),
            1,
        )

        active_buckets, inverse_indices = np.unique(batch_buckets, return_inverse=True)
        weight_grad = np.stack(
            [
                np.bincount(inverse_indices, column[word_indices])
                for column in emission_grad.T
            ]
        )
        weight_sq_grads[:, active_buckets] += weight_grad**2
        model.weights[:, active_buckets] -= (
            LEARNING_RATE * weight_grad / np.sqrt(weight_sq_grads[:, active_buckets])
        )
        transition_sq_grads += transition_grad**2
        model.transitions -= (
            5 * LEARNING_RATE * transition_grad / np.sqrt(transition_sq_grads)
        )
