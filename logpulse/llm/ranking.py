"""Text quality scores learned from preferences between pairs of documents.

A Bradley-Terry model: the chance that one document is better than another is
the logistic function of the difference of their scores, and a score is a
weighted sum of features of the text. A quantile of the scores divides good
from poor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.llm.common import hash_sample, in_fold, table

#: Labelled documents that the model is fitted on, at most (about): a bounded sample.
TRAINING_DOCUMENTS = 20_000
PAIRS = 60_000
CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": b" \t\r\x0b\x0c",
    "line": b"\n",
    "stop": b".,",
    "bang": b"!?",
    "bar": b"|",
    "mark": b"#$%&*@~^+=<>_/\\",
    "other": b"'\"()[]{}:;-`",
}
BYTE_CLASS = np.full(256, len(CLASSES))
for _i, _members in enumerate(CLASSES.values()):
    BYTE_CLASS[list(_members)] = _i


def features(text: str) -> np.ndarray:
    """Shares of kinds of characters, and how much words and lines repeat."""
    raw = text.encode()
    kinds = np.bincount(BYTE_CLASS, np.bincount(np.frombuffer(raw, np.uint8), minlength=256), len(CLASSES) + 1)
    words, lines = raw.split(), raw.split(b"\n")
    n, distinct = len(words), len(set(words))
    shares = np.sqrt(kinds / max(1, len(raw)))
    rest = [np.log1p(n) / 10, np.log1p(distinct) / np.log1p(max(1, n)), distinct / max(1, n), len(raw) / max(1, n) / 50, len(set(lines)) / len(lines)]
    return np.concatenate([shares, np.minimum(rest, 2)])


class QualityModel:
    """Weights of the features and the score that divides good from poor."""

    def __init__(self, weights: np.ndarray, threshold: float, spread: float):
        self.weights, self.threshold, self.spread = weights, threshold, spread

    def score(self, x: np.ndarray) -> np.ndarray:
        """0 to 1; 0.5 at the threshold."""
        return 1 / (1 + np.exp(np.clip(-(x @ self.weights - self.threshold) / self.spread, -500, 500)))


def fit_preferences(x: np.ndarray, good: np.ndarray, pairs: int = PAIRS, penalty: float = 1e-3) -> QualityModel:
    """Fit the pairwise model by Newton steps on the logistic loss of feature differences.

    Without both good and poor examples every document scores 0.5.
    """
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    weights = np.zeros(x.shape[1])
    if not len(better) or not len(worse):
        return QualityModel(weights, 0.0, 1.0)
    rng = np.random.default_rng(7)
    gap = x[rng.choice(better, pairs)] - x[rng.choice(worse, pairs)]
    for _ in range(25):
        loses = 1 / (1 + np.exp(np.clip(gap @ weights, -500, 500)))
        gradient = gap.T @ loses / pairs - penalty * weights
        curve = (gap * (loses * (1 - loses))[:, None]).T @ gap / pairs + penalty * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, gradient)
    scores = x @ weights
    threshold = float(np.quantile(scores, np.mean(~good), method="midpoint"))
    return QualityModel(weights, threshold, max(1e-6, float(np.std(scores)) / 4))


def _features_column(text: str):
    @F.arrow_udf("array<double>")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([features(t.as_py() or "") for t in texts], pa.list_(pa.float64()))

    return compute(F.col(text))


def fit_quality(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality") -> QualityModel:
    """Fit on a bounded sample of labelled documents; rows without a label teach nothing."""
    labels = labels.select(F.col(key).alias("_key"), F.col(label).alias("_label")).dropna().distinct()
    share = min(1.0, TRAINING_DOCUMENTS / max(1, labels.count()))
    # The sample has a bounded number of rows, so it can go to every task.
    sample = F.broadcast(hash_sample(labels, "_key", share))
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(sample, "_key").select("_label", _features_column("_text").alias("x")).collect()
    width = len(features(""))
    return fit_preferences(np.array([r["x"] for r in rows]).reshape(-1, width), np.array([r["_label"] == 1 for r in rows], bool))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add ``quality_score`` (0 to 1, from 0.5 on: good); null texts count as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(np.array([features(t.as_py() or "") for t in texts]).reshape(-1, len(model.weights))))

    return docs.withColumn("quality_score", score(F.col(text)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; labels of one fold in three are never learned from.

    Output: doc_id, held_out, score, predicted.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality(docs, table(spark, folder, "labels").where(~in_fold("doc_id", 3, 1)))
    score = F.col("quality_score")
    return score_quality(docs, model).select("doc_id", in_fold("doc_id", 3, 1).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))
