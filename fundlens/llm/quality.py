"""Quality classifier: regularised quadratic discriminant over statistics of a text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_TRAINING_ROWS = 20_000
SHRINKAGE = 0.1
THRESHOLD = 0.3
FOLDS = 5

_BYTES = np.arange(256)
# Shares of these byte classes are features: capitals, digits, stops and commas, other symbols, line ends, non-ASCII.
_CLASSES = np.stack([
    (_BYTES >= 65) & (_BYTES <= 90),
    (_BYTES >= 48) & (_BYTES <= 57),
    np.isin(_BYTES, list(b".,;:'\"")),
    np.isin(_BYTES, list(b"!#$%&()*+-/<=>?@[\\]^_`{|}~")),
    _BYTES == 10,
    _BYTES >= 128,
]).T.astype(float)


def text_statistics(text: str | None) -> np.ndarray:
    """Transformed statistics of a whole text; null counts as empty."""
    text = text or ""
    data = text.encode()
    words, lines = text.split(), text.split("\n")
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CLASSES / max(1, len(data))
    distinct = len(set(words)) / np.sqrt(len(words) + 1)
    return np.concatenate([
        np.log(shares + 0.002),
        np.log([len(words) + 1, len(data) / (len(words) + 1) + 1, distinct + 0.1, len(set(lines)) / len(lines)]),
    ])


@dataclass
class QualityModel:
    """Mean, inverse Cholesky factor and log weight per class (0 and 1); empty without both classes."""

    classes: list[tuple[np.ndarray, np.ndarray, float]]

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, shrinkage: float = SHRINKAGE) -> QualityModel:
        classes = []
        for label in (0, 1):
            rows = features[labels == label]
            if len(rows) < 2:
                return cls([])
            spread = np.cov(rows.T)
            spread = (1 - shrinkage) * spread + shrinkage * np.diag(np.diag(spread)) + 1e-2 * np.eye(len(spread))
            factor = np.linalg.inv(np.linalg.cholesky(spread))
            classes.append((rows.mean(axis=0), factor, np.log(len(rows) / len(labels)) + np.log(np.diag(factor)).sum()))
        return cls(classes)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1; 0.5 for every text when the model saw only one class."""
        if not self.classes:
            return np.full(len(features), 0.5)
        low, high = (weight - 0.5 * (((features - mean) @ factor.T) ** 2).sum(axis=1)
                     for mean, factor, weight in self.classes)
        return 1 / (1 + np.exp(np.clip(low - high, -500, 500)))


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fold never used for training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def fit_quality(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Fit on at most `max_rows` labelled documents outside the held-out fold, chosen by a hash of their id."""
    chosen = labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select(
        "doc_id", "quality").distinct().orderBy(F.xxhash64("doc_id"), "quality").limit(max_rows)

    def statistics(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"],
                                "features": [text_statistics(t) for t in batch["text"]]})

    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").mapInPandas(
        statistics, "doc_id long, quality int, features array<double>").toPandas()
    if rows.empty:
        return QualityModel([])
    rows = rows.assign(key=rows["features"].map(tuple)).sort_values(["doc_id", "quality", "key"])
    return QualityModel.fit(np.stack(rows["features"]), rows["quality"].to_numpy())


def quality_score(text: Column, model: QualityModel) -> Column:
    """Score of a text column between 0 and 1."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack([text_statistics(t) for t in texts])) if len(texts) else [], dtype=float)

    return score(text)


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Add `score` to doc_id and text of every document.

    Empty and null texts get a score too, repeated rows the same one. Labels
    other than 0 and 1 are ignored. Other columns of the inputs don't matter.
    """
    return documents.select("doc_id", "text", quality_score(F.col("text"), fit_quality(documents, labels)).alias("score"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and decision of every document."""
    documents, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    return score_documents(documents, labels).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
