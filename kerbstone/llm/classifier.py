"""A quality classifier: a support vector machine on naive Bayes features (Wang and Manning, 2012).

Each text is represented as a set of hashed token n-grams and token-shape n-grams; shapes generalise
to unseen words. Each binary feature is scaled by its log-count ratio between the classes, and the
vector is L2-normalised.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.llm.arrays import mix, run_boundaries, segment_sums, window_hashes
from kerbstone.llm.batches import (
    Columns,
    id_and_text,
    map_texts,
    rebatch,
    broadcast_model,
)
from kerbstone.llm.linear import fit_hinge, fit_sigmoid, sigmoid
from kerbstone.llm.texts import Spans, Texts, between, is_digit, is_letter, is_space
from kerbstone.operators.joins import broadcast_if_small, lookup
from kerbstone.session import materialize

_TOKEN_NGRAMS = (1, 2)
_SHAPE_NGRAMS = (2, 3, 4)
_CALIBRATION_FOLDS = 3
_MAX_BROADCAST_LABELS = 1_000_000


class Indicators(NamedTuple):
    """Sparse binary features in CSR layout. Text `i` has `features[offsets[i]:offsets[i + 1]]`."""

    features: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.ChunkedArray, bits: int) -> "Indicators":
        """Hash all n-grams of each text to distinct `bits`-bit feature indices."""
        tokens, hashes, shapes = _tokenize(texts)
        doc_idx, keys = tokens.owners(), []
        for values, sizes in ((hashes, _TOKEN_NGRAMS), (shapes, _SHAPE_NGRAMS)):
            for size in sizes:
                features = (window_hashes(values, size) >> 64 - bits).view(np.int64)
                start_doc = doc_idx[: len(features)]
                keys.append(
                    (start_doc << bits | features)[start_doc == doc_idx[size - 1 :]]
                )
        keys = np.sort(np.concatenate(keys))
        keys = keys.compress(run_boundaries(keys)[:-1])
        offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << bits)
        return cls((keys & (1 << bits) - 1).astype(np.int32), offsets)

    def total(self, feature_values: np.ndarray) -> np.ndarray:
        """Sum `feature_values` over the features present in each text."""
        return segment_sums(
            feature_values.take(self.features), self.offsets, np.float64
        )


class QualityModel(NamedTuple):
    """Fitted per-feature log-count ratios and weights, with margins calibrated to log-odds."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and `score`, the probability of label 1 given only the text.

        Null or empty text has no features and is scored by the bias alone. Scoring requires no
        shuffle, and the model size depends only on the number of features.
        """
        tables = (self.ratios * self.weights).astype(np.float32), self.ratios**2
        tables_bc = broadcast_model(docs.sparkSession, tables)
        bias = self.bias
        bits = len(self.ratios).bit_length() - 1

        def score_batch(texts: pa.ChunkedArray) -> Columns:
            dot_products, sum_squares = map(
                Indicators.of(texts, bits).total, tables_bc.value
            )
            return {"score": sigmoid(dot_products / _l2_norm(sum_squares) + bias)}

        return map_texts(id_and_text(docs), score_batch, "score double")


@dataclass(frozen=True)
class NaiveBayesSvm:
    """Estimator that fits a `QualityModel`.

    Log-count ratios are computed from all labelled documents. The SVM is trained in a single
    process, using a hash-based sample if needed to stay within `max_fit_rows` rows and about
    `max_fit_indicators` non-zero feature entries.
    """

    feature_bits: int = 20
    smoothing: float = 100.0
    cost: float = 1.0
    max_fit_rows: int = 20_000
    max_fit_indicators: int = 10_000_000

    def fit(self, docs: DataFrame, labels: DataFrame) -> QualityModel:
        """Train on the documents labelled 0 or 1 in `labels` (`doc_id`, `label`).

        Null ids, other label values and ids with conflicting labels are dropped. With only one
        class, all texts get the same or nearly the same score; with no examples, they score 0.5.
        """
        examples = _join_labels(docs, labels)
        counts, rows = self._count_features(examples)
        features, targets = self._sample(examples, rows, counts.sum())

        # Calibrate on out-of-fold margins, holding rows out of both the ratios and the weights.
        margins = np.zeros(len(features))
        for fold in range(_CALIBRATION_FOLDS):
            is_holdout = np.arange(len(features)) % _CALIBRATION_FOLDS == fold
            train_counts = counts.copy()
            for i in np.flatnonzero(is_holdout):
                train_counts[targets[i], features[i]] -= 1
            train_features = [features[i] for i in np.flatnonzero(~is_holdout)]
            ratios, weights, bias = self._solve(
                train_features, targets[~is_holdout], train_counts
            )
            for i in np.flatnonzero(is_holdout):
                margins[i] = (
                    weights[features[i]] @ _scale_features(features[i], ratios) + bias
                )
        slope, intercept = fit_sigmoid(margins, targets)
        ratios, weights, bias = self._solve(features, targets, counts)
        return QualityModel(ratios, slope * weights, slope * bias + intercept)

    def _solve(
        self, samples: list[np.ndarray], targets: np.ndarray, counts: np.ndarray
    ) -> tuple:
        ratios = log_count_ratios(counts, self.smoothing)
        rows = [(features, _scale_features(features, ratios)) for features in samples]
        return ratios, *fit_hinge(rows, targets, len(ratios), self.cost)

    def _count_features(self, examples: DataFrame) -> tuple[np.ndarray, int]:
        """Return each feature's document frequency per class, and the total document count."""
        bits = self.feature_bits
        n_cells = 2 << bits

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(n_cells + 1, np.int64)
            for rows in rebatch(batches):
                features, offsets = Indicators.of(rows["text"], bits)
                targets = np.repeat(rows["label"].to_numpy(), np.diff(offsets))
                np.add.at(counts, targets << bits | features, 1)
                counts[n_cells] += len(rows)
            nonzero = np.flatnonzero(counts)
            yield from pa.table({"cell": nonzero, "count": counts[nonzero]}).to_batches(
                1 << 16
            )

        partials = examples.select("label", "text").mapInArrow(
            count_partition, "cell long, count long"
        )
        totals = partials.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
        counts = np.zeros(n_cells + 1, np.int64)
        counts[totals["cell"].to_numpy()] = totals["count"].to_numpy()
        return counts[:n_cells].reshape(2, -1), int(counts[n_cells])

    def _sample(
        self, examples: DataFrame, rows: int, n_indicators: int
    ) -> tuple[list, np.ndarray]:
        """Collect the features and labels of the training sample, ordered by content hash."""
        fraction = min(
            self.max_fit_rows / max(rows, 1),
            self.max_fit_indicators / max(n_indicators, 1),
        )
        draw = F.expr("pmod(xxhash64(doc_id, text), 1L << 52) / (1L << 52) AS draw")
        bits = self.feature_bits

        def extract_features(texts: pa.ChunkedArray) -> Columns:
            features, offsets = Indicators.of(texts, bits)
            return {"features": pa.ListArray.from_arrays(offsets, features)}

        sampled_df = examples.select(draw, "label", "text").where(
            F.col("draw") < float(fraction)
        )
        sample = (
            map_texts(sampled_df, extract_features, "features array<int>")
            .distinct()
            .toArrow()
        )
        order = np.argsort(sample["draw"].to_numpy())[: self.max_fit_rows]
        doc_features = [sample["features"][row].values.to_numpy() for row in order]
        return doc_features, sample["label"].to_numpy()[order]


def log_count_ratios(counts: np.ndarray, smoothing: float) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in class 1 to that in class 0.

    The `smoothing` pseudocounts are split in proportion to class size, so rare features have a log
    ratio near zero regardless of class imbalance.
    """
    class_totals = counts.sum(axis=1, keepdims=True) + 1
    frequencies = counts / class_totals + smoothing / class_totals.sum()
    return np.log(frequencies[1] / frequencies[0]).astype(np.float32)


def _l2_norm(sum_squares: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(sum_squares, 1e-12))


def _scale_features(features: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    values = ratios[features]
    return values / _l2_norm(values @ values)


def _join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    valid = labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
    consistent = (
        valid.groupBy("doc_id")
        .agg(F.expr("avg(label) AS mean"))
        .where("mean IN (0, 1)")
    )
    doc_labels = materialize(consistent.selectExpr("doc_id", "int(mean) AS label"))
    doc_labels = broadcast_if_small(doc_labels, _MAX_BROADCAST_LABELS)
    return lookup(id_and_text(docs), doc_labels, ["doc_id"], "inner")


def _tokenize(texts: pa.ChunkedArray) -> tuple[Spans, np.ndarray, np.ndarray]:
    """Split texts into words and punctuation runs, returning spans, token hashes and shape hashes.

    A word's shape encodes its capitalisation, whether it starts with a digit, and whether it
    repeats the previous token. Punctuation uses its token hash as its shape.
    """
    data, offsets = Texts.of(texts, ending=b" ")
    word_mask = is_letter(data) | is_digit(data)
    space_mask = is_space(data)
    boundaries = np.flatnonzero(run_boundaries(word_mask) | run_boundaries(space_mask))
    non_space = np.flatnonzero(~space_mask[boundaries[:-1]])
    starts = boundaries[non_space]
    stops = boundaries[1:][non_space]
    tokens = Spans(data, starts, stops, np.searchsorted(starts, offsets))
    hashes = tokens.hashes()
    is_run_start = run_boundaries(hashes)
    is_run_start[tokens.offsets] = True
    first, last = data[starts], data[stops - 1]
    flags = (
        between(first, *b"AZ"),
        between(last, *b"AZ"),
        is_digit(first),
        is_run_start[:-1],
    )
    shapes = sum(
        flag.view(np.uint8) << bit for bit, flag in enumerate(flags)
    ) + np.uint64(1)
    return tokens, hashes, mix(np.where(word_mask[starts], shapes, hashes))
