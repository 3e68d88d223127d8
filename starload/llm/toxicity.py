"""Toxicity scoring with a bag-of-subwords classifier.

A text is represented by the mean embedding of the character n-grams in its words and classified by
a linear softmax layer (Joulin, Grave, Bojanowski and Mikolov, "Bag of Tricks for Efficient Text
Classification", 2017). A misspelt insult shares most of its n-grams with the correct spelling, so
it scores high even if it never appeared in training.

Only n-grams significantly associated with a label get an embedding; all others are zero vectors.
Without this feature selection, the model overfits to the rare words of a small sample. A long text
gets its maximum passage score, since averaging over the full text would dilute a few toxic lines.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.arrays import (
    GOLDEN_GAMMA,
    PORTION_BYTES,
    batched_udf,
    code_points,
    counts_to_offsets,
    rebatch_by_bytes,
    run_offsets,
)
from starload.llm.rows import wrap_rows, unwrap_rows
from starload.llm.training import labelled_sample
from starload.sources.scratch import materialize

NGRAM_LENGTHS = range(3, 7)
BUCKET_BITS = 24
MAX_VECTORS = 20_000
# Minimum likelihood-ratio statistic for an n-gram to count as associated with a label.
MIN_ASSOCIATION = 25
DIMENSIONS = 16
EPOCHS = 200
LEARNING_RATE = 0.1
PASSAGE_CHARACTERS = 2000
# Number of zero vectors added to every text, so a single n-gram cannot dominate a very short one.
PADDING = 500
# Occurrences of an n-gram within a text are not independent, so feature selection caps the count.
MAX_USES = 8
# Number of characters processed at a time during n-gram extraction.
BLOCK = 1 << 20

_SPACE = 0x20
_LOW_32_MASK = 2**32 - 1
# Word separator lookup table by ASCII code; the last entry covers all non-ASCII characters.
_IS_WORD_SEPARATOR = np.array(
    [not chr(code).isalnum() for code in range(128)] + [False]
)


@dataclass(frozen=True)
class Bags:
    """A sparse matrix of relative n-gram frequencies: one row per text, one column per embedding."""

    texts: int
    rows: np.ndarray
    vectors: np.ndarray
    shares: np.ndarray

    def average(self, values: np.ndarray) -> np.ndarray:
        """Return each text's weighted mean of ``values``, which has one row per embedding."""
        return self._sums(values, self.vectors, self.rows, self.texts)

    def spread(self, values: np.ndarray, num_vectors: int) -> np.ndarray:
        """Propagate per-text ``values`` back to the embeddings (the transpose of ``average``)."""
        return self._sums(values, self.rows, self.vectors, num_vectors)

    def _sums(
        self, values: np.ndarray, by: np.ndarray, groups: np.ndarray, num_groups: int
    ) -> np.ndarray:
        sums = [
            np.bincount(groups, self.shares * column[by], num_groups)
            for column in values.T
        ]
        return np.column_stack(sums)


@dataclass(frozen=True)
class ToxicityModel:
    """The sorted hash ``buckets``, their embedding ``vectors``, and the softmax layer."""

    buckets: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def chances(self, bags: Bags) -> np.ndarray:
        """Return the probabilities of labels 0 and 1, with one row per text."""
        # Averaging commutes with the linear layer, so project first and sum two values per n-gram.
        logits = bags.average(self.vectors @ self.weights) + self.biases
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return each text's toxicity probability, taken as the maximum over its passages."""
        passages = [_split_passages(text) for text in texts.to_pylist()]
        probs = self.chances(
            build_ngram_bags(pa.array(chain.from_iterable(passages)), self.buckets)
        )
        offsets = counts_to_offsets([len(text_passages) for text_passages in passages])[
            :-1
        ]
        return pa.array(np.maximum.reduceat(probs[:, 1], offsets))


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label_column: str = "toxic",
    id_column: str = "doc_id",
    text_column: str = "text",
    max_rows: int = 8_000,
    max_bytes: int = 32 << 20,
) -> ToxicityModel:
    """Fit the model on up to ``max_rows`` untruncated labelled texts, at most ``max_bytes`` total.

    With no labels, every text scores 0.5. With only one class, every text is assigned that class.
    """
    sample = labelled_sample(
        documents, labels, label_column, max_rows, id_column, text_column
    )
    sample = materialize(sample.filter(F.octet_length("text") <= max_bytes))
    sizes = sample.select("draw", F.octet_length("text")).toArrow().sort_by("draw")
    cutoff = np.searchsorted(np.cumsum(sizes[1].to_numpy()), max_bytes, "right")
    if cutoff < len(sizes):
        sample = sample.filter(F.col("draw") < sizes["draw"][cutoff].as_py())
    table = sample.toArrow().sort_by("draw")
    return fit(table["text"].combine_chunks(), table["label"].to_numpy())


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``score``, the toxicity probability. A text with no words is scored as the zero vector."""
    score = batched_udf(model.scores, "double")("text")
    return unwrap_rows(wrap_rows(documents, id_column, text_column), score=score)


def fit(texts: pa.Array, labels: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Jointly train the embeddings and softmax layer with full-batch Adam on cross-entropy loss."""
    buckets, effect_sizes = _select_predictive_buckets(texts, labels)
    bags = build_ngram_bags(texts, buckets)
    targets = np.eye(2)[labels]
    model = ToxicityModel(
        buckets,
        np.zeros((len(buckets), DIMENSIONS)),
        np.random.default_rng(seed).normal(size=(DIMENSIONS, 2)),
        np.log(targets.sum(axis=0) + 1),
    )
    # N-grams common to both classes get a lower learning rate, to avoid false positives on short texts.
    parameters = [
        (model.vectors, effect_sizes[:, None] ** 2),
        (model.weights, 1),
        (model.biases, 1),
    ]
    moments = [np.zeros((2, *param.shape)) for param, _ in parameters]
    for epoch in range(1, EPOCHS + 1):
        errors = model.chances(bags) - targets
        bucket_errors = bags.spread(errors, len(buckets))
        gradients = [
            bucket_errors @ model.weights.T,
            model.vectors.T @ bucket_errors,
            errors.sum(axis=0),
        ]
        step_size = LEARNING_RATE * np.sqrt(1 - 0.999**epoch) / (1 - 0.9**epoch)
        for (param, lr_scale), gradient, (mean, mean_sq) in zip(
            parameters, gradients, moments
        ):
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.001 * (gradient**2 - mean_sq)
            param -= step_size * lr_scale * mean / (np.sqrt(mean_sq) + 1e-8)
    return model


def build_ngram_bags(texts: pa.Array, buckets: np.ndarray) -> Bags:
    """Count each text's n-grams that hash to ``buckets``, normalized by its padded n-gram total."""
    prefilter = np.zeros(2**BUCKET_BITS >> 4, bool)
    prefilter[buckets >> 4] = True
    totals = np.full(len(texts), PADDING)
    partial_counts = [np.zeros((2, 0), np.int64)]
    for rows, ngrams in _ngrams(texts):
        totals += np.diff(np.searchsorted(rows, np.arange(len(texts) + 1)))
        candidates = np.flatnonzero(prefilter[ngrams >> 4])
        indices = np.searchsorted(buckets, ngrams[candidates], "right") - 1
        keys = (rows[candidates] << 32 | indices)[
            buckets[indices] == ngrams[candidates]
        ]
        partial_counts.append(np.stack(np.unique(keys, return_counts=True)))
    keys, counts = np.concatenate(partial_counts, axis=1)
    return Bags(
        len(texts), keys >> 32, keys & _LOW_32_MASK, counts / totals[keys >> 32]
    )


def _split_passages(text: str) -> list[str]:
    """Split a text into passages of similar length, breaking at a nearby space where possible."""
    num_passages = len(text) // PASSAGE_CHARACTERS + 1
    targets = [i * len(text) // num_passages for i in range(1, num_passages)]
    boundaries = [
        max(text.rfind(" ", target - 100, target), target - 100) for target in targets
    ]
    return [text[start:end] for start, end in pairwise([0, *boundaries, len(text)])]


def _ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of row indices and hash buckets for the n-grams of every space-padded word."""
    row_offset = 0
    for batch in rebatch_by_bytes([pa.record_batch([texts], ["text"])], PORTION_BYTES):
        codes, offsets = code_points(
            [f" {text.lower()} " for text in batch[0].to_pylist()]
        )
        for start in range(0, len(codes), BLOCK):
            block = codes[start : start + BLOCK + NGRAM_LENGTHS[-1] - 1]
            row_lengths = np.diff(np.clip(offsets - start, 0, len(block)))
            rows = np.repeat(row_offset + np.arange(batch.num_rows), row_lengths)
            in_word = ~_IS_WORD_SEPARATOR.take(block, mode="clip")
            chars = np.where(in_word, block, _SPACE).astype(np.uint64)
            hashes = (chars[:-1] * GOLDEN_GAMMA ^ chars[1:]) * GOLDEN_GAMMA
            is_valid = np.ones(len(hashes), bool)
            for length in NGRAM_LENGTHS:
                hashes = (hashes[:-1] ^ chars[length - 1 :]) * GOLDEN_GAMMA
                is_valid = is_valid[:-1] & in_word[length - 2 : -1]
                indices = np.flatnonzero(is_valid[:BLOCK])
                yield rows[indices], (hashes[indices] >> (64 - BUCKET_BITS)).view(
                    np.int64
                )
        row_offset += batch.num_rows


def _select_predictive_buckets(
    texts: pa.Array, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets most associated with a label, and their effect sizes from 0 to 1."""
    class_counts = np.zeros(
        (2, 2**BUCKET_BITS), np.min_scalar_type(MAX_USES * len(texts) + 2**14)
    )
    for rows, ngrams in _ngrams(texts):
        keys = np.sort(rows << 32 | ngrams)
        runs = run_offsets(keys)
        keys = keys[runs[:-1]]
        counts = np.minimum(np.diff(runs), MAX_USES)
        flat_indices = labels[keys >> 32] << BUCKET_BITS | keys & _LOW_32_MASK
        np.add.at(class_counts.ravel(), flat_indices, counts.astype(class_counts.dtype))
    class_priors = (class_counts.sum(axis=1, keepdims=True) + 1) / (
        class_counts.sum() + 2
    )
    buckets = np.flatnonzero(class_counts.max(axis=0) > 1)
    observed = class_counts[:, buckets].astype(float)
    expected = class_priors * observed.sum(axis=0)
    association = 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(
        axis=0
    )
    effect_sizes = ((observed - expected) / (observed.sum(axis=0) - expected + 1)).max(
        axis=0
    )
    selected = np.sort(np.argsort(-association, kind="stable")[:MAX_VECTORS])
    selected = selected[association[selected] >= MIN_ASSOCIATION]
    return buckets[selected], effect_sizes[selected]
