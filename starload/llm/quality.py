"""Score document quality with a text classifier and a site-level prior.

The classifier produces a log likelihood ratio for each text. It updates a prior estimated from the
other documents under the same path, shrunk towards the host mean, which is in turn shrunk towards
the corpus mean. The shrinkage strength at each level is estimated from the between-site variance
(empirical Bayes). A borderline page is therefore dropped on a low-quality site and kept on a
high-quality one, and the only page of a site gets the corpus average as its prior.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.columns import ColumnOrName
from starload.llm.arrays import (
    SpanHashes,
    WordSpans,
    batched_udf,
    parent_indices,
    run_offsets,
)
from starload.llm.rows import ROW_KEY, materialize_for_join, wrap_rows, unwrap_rows
from starload.llm.training import labelled_sample
from starload.operators.joins import attach, lacking, lookup
from starload.sources.scratch import materialize

L2_PENALTY = 0.01
# Clamp site priors away from 0 and 1 so that strong text evidence can override them.
MIN_PRIOR = 0.01
# Prior strength, in documents, used when sites differ by no more than sampling noise.
MAX_PRIOR_STRENGTH = 1e6

_SITE_KEY = ["host", "path"]
# ASCII character classes counted for the text features.
_CHAR_CLASSES = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    ".,;:?",
    "!#$%&*+<=>@[\\]^_`{|}~",
    "\n",
)
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next((k for k, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars), -1)
        for byte in range(256)
    ],
    np.int8,
)


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression on ``text_features``, with the positive rate of its training set."""

    weights: np.ndarray
    good_share: float

    def log_odds(self, text: ColumnOrName) -> Column:
        """Return the log odds that a non-null text is high quality, or null if it has no words."""

        def predict(texts: pa.Array) -> pa.Array:
            words = WordSpans(texts)
            return pa.array(
                (text_features(words) * self.weights).sum(1), mask=words.counts == 0
            )

        return batched_udf(predict, "double")(text)


def text_features(words: WordSpans) -> np.ndarray:
    """Return one feature row per text: an intercept, text quality ratios and their squares."""
    num_texts = len(words.counts)
    text_indices = parent_indices(words.offsets)
    hashes = words.hashes()
    char_classes = _BYTE_TO_CHAR_CLASS[words.data]
    lower, upper, numerals, punctuation, symbols, newlines = (
        np.diff(
            np.searchsorted(
                np.flatnonzero(char_classes == char_class), words.text_offsets
            )
        )
        for char_class in range(len(_CHAR_CLASSES))
    )
    num_bytes = np.maximum(np.diff(words.text_offsets), 1)
    num_words = np.maximum(words.counts, 1)
    positions = np.arange(len(hashes))
    text_ends = words.offsets[1:][text_indices]

    def word_fraction(selection: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices[selection], minlength=num_texts) / num_words

    def duplicate_fraction(values: np.ndarray) -> np.ndarray:
        sorted_keys = np.sort(text_indices << 32 | (values >> 32).view(np.int64))
        return 1 - word_fraction(run_offsets(sorted_keys)[:-1])

    ratios = [
        upper / np.maximum(lower + upper, 1),
        numerals / num_bytes,
        symbols / num_bytes,
        symbols / num_words,
        punctuation / num_words,
        newlines / num_words,
        num_words / num_bytes,
        1 / np.sqrt(num_words),
        word_fraction(words.ends - words.starts <= 3),
        word_fraction(char_classes[words.ends - 1] == _BYTE_TO_CHAR_CLASS[ord("#")]),
        1 - word_fraction(run_offsets(hashes, text_indices)[:-1]),
        duplicate_fraction(hashes),
        duplicate_fraction(
            SpanHashes(hashes).of(positions, np.minimum(positions + 3, text_ends))
        ),
    ]
    ratios = np.minimum(np.column_stack(ratios), 1)
    return np.column_stack([np.ones(num_texts), ratios, ratios**2])


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    max_rows: int = 20_000,
) -> QualityModel:
    """Fit the classifier on at most ``max_rows`` labelled documents; label 1 means high quality.

    Features are collected to the driver, but texts are not. With no labels, the model predicts a
    probability of 0.5 for every text.
    """

    def featurize(texts: pa.Array) -> pa.Array:
        return pa.array(list(text_features(WordSpans(texts))))

    sample = labelled_sample(
        documents, labels, label_column, max_rows, id_column, text_column
    )
    featurized = sample.withColumn(
        "features", batched_udf(featurize, "array<double>")("text")
    )
    table = featurized.drop("text").toArrow().sort_by("draw")
    targets = table["label"].to_numpy()
    num_features = text_features(WordSpans(pa.array([""]))).shape[1]
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_features)
    )
    return QualityModel(
        _fit_logistic(features, targets), float(targets.sum() + 1) / (len(targets) + 2)
    )


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    host: ColumnOrName,
    path: ColumnOrName,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``text_score``, ``site_prior``, ``score`` and ``keep`` for every row.

    ``text_score`` is the probability of high quality given the text alone; ``score`` also uses the
    site prior. A null host or path is treated as a regular key. A text with no words scores 0, has
    a null prior, and is excluded from the site statistics.
    """
    scores = _compute_scores(
        _with_site_keys(documents, host, path, id_column, text_column), model, threshold
    )
    return scores.select("doc_id", "text_score", "site_prior", "score", "keep")


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel,
    host: ColumnOrName,
    path: ColumnOrName,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that ``score_quality`` flags as ``keep``, with all input columns."""
    rows = _with_site_keys(documents, host, path, id_column, text_column)
    rejected_keys = (
        _compute_scores(rows, model, threshold)
        .filter("NOT keep")
        .select(*ROW_KEY, *_SITE_KEY)
        .distinct()
    )
    return unwrap_rows(
        lacking(rows, materialize_for_join(rejected_keys), [*ROW_KEY, *_SITE_KEY])
    )


def host_and_path(url: ColumnOrName) -> tuple[Column, Column]:
    """Extract a URL's host (without ``www.``) and top-level directory; null if it is malformed."""
    host, path = (F.try_parse_url(url, F.lit(part)) for part in ("HOST", "PATH"))
    return F.regexp_replace(F.lower(host), r"^www\.", ""), F.regexp_extract(
        path, "^/([^/]*)/", 1
    )


def _fit_logistic(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit L2-regularized logistic regression using Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return (
            np.logaddexp(0, log_odds) - targets * log_odds
        ).sum() + L2_PENALTY / 2 * weights @ weights

    weights = np.zeros(features.shape[1])
    for _ in range(50):
        probs = 0.5 + 0.5 * np.tanh(features @ weights / 2)
        hessian = (features.T * probs * (1 - probs)) @ features + L2_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, features.T @ (probs - targets) + L2_PENALTY * weights
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _with_site_keys(
    documents: DataFrame,
    host: ColumnOrName,
    path: ColumnOrName,
    id_column: str,
    text_column: str,
) -> DataFrame:
    return wrap_rows(
        documents, id_column, text_column, host=F.xxhash64(host), path=F.xxhash64(path)
    )


def _compute_scores(
    rows: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    scored = materialize(
        rows.select(
            "doc_id", *ROW_KEY, *_SITE_KEY, model.log_odds("text").alias("odds")
        )
    )
    scored = scored.withColumn("own", _sigmoid(F.col("odds")))
    path_stats = materialize(
        scored.dropna(subset="own")
        .groupBy(*_SITE_KEY)
        .agg(F.count("*").alias("n"), F.sum("own").alias("good"))
    )
    host_stats = path_stats.groupBy("host").agg(
        F.sum("n").alias("n"), F.sum("good").alias("good")
    )
    site_stats = attach(
        path_stats, host_stats.toDF("host", "host_n", "host_good"), "host", skewed=True
    )

    num_docs, score_sum = path_stats.agg(F.sum("n"), F.sum("good")).first()
    corpus_rate = F.lit(((score_sum or 0) + model.good_share) / ((num_docs or 0) + 1))
    host_strength = _estimate_prior_strength(
        host_stats, corpus_rate, F.lit(num_docs or 1)
    )
    path_strength = _estimate_prior_strength(
        site_stats, F.expr("host_good / host_n"), F.col("host_n")
    )

    def leave_one_out_rate(
        count_column: str, sum_column: str, prior: Column, strength: float
    ) -> Column:
        return (F.col(sum_column) - F.col("own") + strength * prior) / (
            F.col(count_column) - 1 + strength
        )

    host_rate = leave_one_out_rate("host_n", "host_good", corpus_rate, host_strength)
    path_rate = leave_one_out_rate("n", "good", host_rate, path_strength)
    prior = F.greatest(F.lit(MIN_PRIOR), F.least(path_rate, F.lit(1 - MIN_PRIOR)))
    log_likelihood_ratio = F.col("odds") - _logit(F.lit(model.good_share))
    score = F.coalesce(_sigmoid(log_likelihood_ratio + _logit(prior)), F.lit(0.0))
    return lookup(
        scored, materialize_for_join(site_stats), _SITE_KEY, skewed=True
    ).withColumns(
        {
            "text_score": F.coalesce("own", F.lit(0.0)),
            "site_prior": F.when(F.isnotnull("own"), prior),
            "score": score,
            "keep": score >= threshold,
        }
    )


def _estimate_prior_strength(
    group_stats: DataFrame, parent_rate: Column, parent_size: Column
) -> float:
    """Estimate the parent rate's prior strength, in documents, by the method of moments.

    Under a beta prior of strength s, the variance of a group of n documents around its parent rate
    is 1 + (n - 1) / (s + 1) times the sampling variance, corrected for the group's share of that
    parent.
    """
    n = F.col("n")
    dof = 1 - n / parent_size
    variance = F.greatest(parent_rate * (1 - parent_rate), F.lit(MIN_PRIOR))
    chi_squared = n * (F.col("good") / n - parent_rate) ** 2 / variance
    excess_dispersion, weighted_dof = group_stats.agg(
        F.sum(chi_squared - dof), F.sum((n - 1) * dof)
    ).first()
    if not weighted_dof or excess_dispersion <= 0:
        return MAX_PRIOR_STRENGTH
    return min(max(weighted_dof / excess_dispersion - 1, 1.0), MAX_PRIOR_STRENGTH)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _logit(probability: Column) -> Column:
    return F.log(probability / (1 - probability))
