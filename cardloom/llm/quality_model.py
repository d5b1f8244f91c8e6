"""A quality classifier: kernel ridge regression on document statistics, calibrated to a probability.

Random Fourier features approximate the Gaussian kernel (Rahimi and Recht, "Random features for large-scale kernel
machines", 2007), so that the normal equations have a fixed size and can be summed over partitions.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.llm.arrays import segment_sum
from cardloom.llm.text_counts import (
    CHARACTER_CLASSES,
    base_counts,
    character_histograms,
    distinct_counts,
)
from cardloom.llm.texts import Words, with_text_metrics
from cardloom.operators.joins import prefilter_by_bitmap
from cardloom.storage.workspace import materialize_with_metrics, scratch_scope

STATISTICS = (
    "length",
    "word_length",
    "line_length",
    "distinct_words",
    "doubled_words",
    "repeated_words",
    "repeated_lines",
    *CHARACTER_CLASSES,
)
_EXAMPLES_PER_TASK = 200_000
# For calibration, ridge scores are clipped to this range and grouped into bins of this width.
_SCORE_STEP, _SCORE_RANGE = 1 / 512, (-1.0, 2.0)
# Floor on the standard deviation used for scaling, so that a rare character cannot dominate the other statistics.
_MIN_STDDEV = 0.1


class FourierMap(NamedTuple):
    """Maps statistics to features whose inner products approximate the Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, bandwidths: np.ndarray, features: int, seed: int) -> "FourierMap":
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(bandwidths), features)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, features))

    def apply(self, statistics: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.frequencies + self.phases
        )


class QualityModel(NamedTuple):
    """Fitted ridge model. Scores are `base_rate` plus the weighted features, calibrated by interpolating at `knots`."""

    fourier: FourierMap
    weights: np.ndarray
    base_rate: float
    knots: np.ndarray
    probabilities: np.ndarray

    def probability(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(
            self.base_rate + self.fourier.apply(statistics) @ self.weights,
            self.knots,
            self.probabilities,
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    features: int = 384,
    bandwidth: float = 16,
    ridge: float = 0.01,
    seed: int = 0,
) -> QualityModel:
    """Fit a model that predicts `quality` (0 or 1) from `text`, using all `docs` that join to `labels` on `doc_id`.

    `bandwidth` is in standard deviations of each statistic; a wide kernel generalizes to kinds of text with few
    labels.

    Calibration uses leave-one-out scores, which ridge regression gives in closed form, so no holdout set is needed.
    Null ids and labels other than 0 or 1 are ignored. Multiple labels for a document are averaged, and duplicate
    documents count as separate examples. With no training examples, every text scores 0.5.
    """
    valid_labels = labels.filter(
        F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    targets = valid_labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.avg("quality").alias("target")
    )
    keyed_docs = docs.select(F.col("doc_id").cast("long"), "text").withColumn(
        "key", F.xxhash64("doc_id")
    )
    candidates = prefilter_by_bitmap(
        keyed_docs, targets.select(F.xxhash64("doc_id").alias("key")), "key"
    )
    doc_stats = with_text_metrics(
        candidates,
        _statistics_by_name,
        ", ".join(f"{name} double" for name in STATISTICS),
    )
    stddev_exprs = {name: F.stddev_pop(name) for name in STATISTICS}

    with scratch_scope():
        joined = doc_stats.join(targets, "doc_id").select(
            "doc_id", "target", *STATISTICS
        )
        examples, metrics = materialize_with_metrics(
            joined, base_rate=F.avg("target"), **stddev_exprs
        )
        bandwidths = bandwidth * np.array(
            [max(metrics[name] or 0, _MIN_STDDEV) for name in STATISTICS]
        )
        fourier = FourierMap.draw(bandwidths, features, seed)
        base_rate = metrics["base_rate"]
        if not metrics["rows"]:
            return QualityModel(
                fourier, np.zeros(features), 0.5, np.array([0.5]), np.array([0.5])
            )

        examples = examples.coalesce(1 + metrics["rows"] // _EXAMPLES_PER_TASK)
        gram, moments = _normal_equations(examples, fourier, base_rate)
        inverse = np.linalg.inv(gram + ridge * np.eye(features))
        weights = inverse @ moments
        score_bins = _leave_one_out_scores(
            examples, fourier, base_rate, inverse, weights
        )
    return QualityModel(fourier, weights, base_rate, *fit_isotonic_curve(*score_bins))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score` (the probability of quality 1) and `predicted` (1 if `score` >= 0.5), using only the full `text`.

    Both columns are overwritten if present, and no shuffle is needed. A null text is scored as an empty string, whose
    statistics are all 0. Duplicate rows get the same score, and empty input returns an empty DataFrame.
    """

    def score_batch(texts: pa.StringArray) -> dict:
        probability = model.probability(compute_document_statistics(texts))
        return {
            "score": probability,
            "predicted": (probability >= 0.5).astype(np.int32),
        }

    return with_text_metrics(docs, score_batch, "score double, predicted int")


def compute_document_statistics(texts: pa.StringArray) -> np.ndarray:
    """Return one row of `STATISTICS` per text, with log-transformed lengths and square-root-transformed ratios."""
    words = Words.of(texts)
    counts = base_counts(texts, words)
    char_counts = character_histograms(texts, words)
    doc_indices = words.owners
    n_words = np.maximum(counts["n_words"], 1)
    n_lines = np.maximum(counts["n_lines"], 1)
    repeats_previous = np.zeros(len(doc_indices), bool)
    repeats_previous[1:] = (np.diff(words.codes) == 0) & (np.diff(doc_indices) == 0)
    lengths = [
        counts["n_words"],
        counts["word_chars"] / n_words,
        counts["n_words"] / n_lines,
    ]
    ratios = [
        distinct_counts(doc_indices, words.codes, len(texts)) / n_words,
        segment_sum(repeats_previous, words.bounds) / n_words,
        counts["n_repeat_words"] / n_words,
        counts["n_dup_lines"] / n_lines,
        char_counts / np.maximum(char_counts.sum(axis=1, keepdims=True), 1),
    ]
    return np.column_stack([*map(np.log1p, lengths), *map(np.sqrt, ratios)])


def fit_isotonic_curve(
    scores: np.ndarray, totals: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression to `totals / counts` at ascending `scores`, using pool adjacent violators (PAVA)."""
    pools: list[tuple[float, float, int]] = []
    for total, count in zip(totals, counts):
        n_bins = 1
        while pools and pools[-1][0] * count >= total * pools[-1][1]:
            prev_total, prev_count, prev_n_bins = pools.pop()
            total, count, n_bins = (
                total + prev_total,
                count + prev_count,
                n_bins + prev_n_bins,
            )
        pools.append((total, count, n_bins))
    return scores, np.concatenate(
        [np.full(n_bins, total / count) for total, count, n_bins in pools]
    )


def _statistics_by_name(texts: pa.StringArray) -> dict:
    return dict(zip(STATISTICS, compute_document_statistics(texts).T))


def _iter_feature_batches(
    batches: Iterator[pa.RecordBatch], fourier: FourierMap
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        statistics = np.column_stack([batch[name].to_numpy() for name in STATISTICS])
        yield fourier.apply(statistics), batch["target"].to_numpy()


def _normal_equations(
    examples: DataFrame, fourier: FourierMap, base_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z'Z and Z'y by building one partial matrix per partition and summing them element-wise in Spark."""
    n_features = len(fourier.phases)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_features, n_features + 1))
        for features, targets in _iter_feature_batches(batches, fourier):
            sums += features.T @ np.column_stack([features, targets - base_rate])
        yield pa.record_batch({"cell": np.arange(sums.size), "part": sums.ravel()})

    partial_sums = examples.mapInArrow(compute_partial_sums, "cell long, part double")
    cells = (
        partial_sums.groupBy("cell")
        .agg(F.sum("part").alias("total"))
        .toArrow()
        .sort_by("cell")
    )
    sums = cells["total"].to_numpy().reshape(n_features, n_features + 1)
    return sums[:, :-1], sums[:, -1]


def _leave_one_out_scores(
    examples: DataFrame,
    fourier: FourierMap,
    base_rate: float,
    inverse: np.ndarray,
    weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin the examples by leave-one-out score and return each bin's score, label sum and example count."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for features, targets in _iter_feature_batches(batches, fourier):
            leverage = ((features @ inverse) * features).sum(axis=1)
            loo_scores = (base_rate + features @ weights - leverage * targets) / (
                1 - leverage
            )
            bin_ids = np.rint(np.clip(loo_scores, *_SCORE_RANGE) / _SCORE_STEP).astype(
                np.int64
            )
            yield pa.record_batch({"step": bin_ids, "target": targets})

    scored = examples.mapInArrow(score_partition, "step long, target double")
    score_bins = scored.groupBy("step").agg(
        F.sum("target").alias("total"), F.count("*").alias("n")
    )
    histogram = score_bins.toArrow().sort_by("step")
    return (
        histogram["step"].to_numpy() * _SCORE_STEP,
        histogram["total"].to_numpy(),
        histogram["n"].to_numpy(),
    )
