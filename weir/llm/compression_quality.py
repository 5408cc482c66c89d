"""Text quality from compression: does a text compress better next to good or to bad texts?

Two zstandard dictionaries are built from labelled good and bad texts. The difference of the two
compressed sizes, in proportion to their sum, together with how well and how much was
compressed, is turned into the probability that the text is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weir.llm.samples import is_held_out, sample_by_value
from weir.llm.storage import prepare_workers

LEVEL = 3
DICTIONARY_BYTES = 110 << 10
SAMPLE_PER_CLASS = 1600
SAMPLE_TEXT_BYTES = 256 << 10
ACCEPTED = 0.7


def _dictionary(texts: list[bytes], size: int = DICTIONARY_BYTES) -> tuple[bytes, bool]:
    """Dictionary bytes, and whether they are plain text since there were too few samples to train on."""
    import zstandard

    if len(texts) >= 100 and sum(map(len, texts)) > 10 * size:
        return zstandard.train_dictionary(size, texts).as_bytes(), False
    return b"\n".join(texts)[-size:] or b"-" * 8, True


class Measure:
    """Sizes of a text compressed with either dictionary, as features."""

    def __init__(self, good: tuple[bytes, bool], bad: tuple[bytes, bool]):
        import zstandard

        def compressor(data: bytes, plain: bool):
            kind = zstandard.DICT_TYPE_RAWCONTENT if plain else zstandard.DICT_TYPE_FULLDICT
            words = zstandard.ZstdCompressionDict(data, dict_type=kind)
            return zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False)

        self.good, self.bad = compressor(*good), compressor(*bad)

    def features(self, texts: list[bytes]) -> np.ndarray:
        sizes = np.array([(len(self.good.compress(t)), len(self.bad.compress(t)), len(t) + 9) for t in texts], float)
        good, bad, raw = sizes.reshape(-1, 3).T
        lean, ratio, length = (bad - good) / (bad + good), np.log(good / raw), np.log(raw)
        squares = (lean**2, ratio**2, length**2, lean * ratio, lean * length, ratio * length)
        return np.stack([lean, ratio, length, *squares], axis=1)


@dataclass(frozen=True)
class CompressionClassifier:
    good: tuple[bytes, bool]
    bad: tuple[bytes, bool]
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def scores(self, texts: list[bytes], measure: Measure | None = None) -> np.ndarray:
        x = ((measure or Measure(self.good, self.bad)).features(texts) - self.mean) / self.scale
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + x @ self.weights[1:], -30, 30)))

    def column(self, spark: SparkSession, text: Column) -> Column:
        """The score of each text as a column; a missing text scores as an empty one."""
        prepare_workers(spark)
        model = spark.sparkContext.broadcast(self)

        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            own = model.value
            measure = Measure(own.good, own.bad)
            for texts in batches:
                yield pd.Series(own.scores([(t or "").encode() for t in texts], measure), dtype="float64")

        return F.pandas_udf(score, "double")(text)


def fit(texts: list[str], labels: list[int], shares: dict[int, float] | None = None) -> CompressionClassifier:
    """Learns from texts labelled 1 (good) or 0; ``shares`` are the labels' shares among all labelled rows.

    Even places of each label make the dictionaries and odd ones calibrate the score. Without
    texts of one label, the score is the share of good ones.
    """
    by = {v: [t.encode() for t, q in zip(texts, labels, strict=True) if q == v] for v in (0, 1)}
    good, bad = (_dictionary(by[v][::2]) for v in (1, 0))
    shares = shares or {v: len(by[v]) / max(1, len(labels)) for v in (0, 1)}
    rest = [(t, v) for v in (0, 1) for t in (by[v][1::2] or by[v])]
    x = Measure(good, bad).features([t for t, _ in rest])
    y = np.array([v for _, v in rest], float)
    if not by[0] or not by[1]:
        share = np.clip(shares.get(1, 0) if rest else 0.5, 1e-3, 1 - 1e-3)
        return CompressionClassifier(good, bad, np.zeros(9), np.ones(9), np.array([np.log(share / (1 - share)), *[0.0] * 9]))
    mean, scale = x.mean(0), x.std(0) + 1e-9
    z = np.c_[np.ones(len(x)), (x - mean) / scale]
    each = np.where(y == 1, shares[1] / (y == 1).mean(), shares[0] / (y == 0).mean())
    damping = np.diag([1e-6, *[1e-3] * 9]) * len(y)
    weights = np.zeros(z.shape[1])
    for _ in range(50):  # Newton's method for logistic regression
        p = 1 / (1 + np.exp(-np.clip(z @ weights, -30, 30)))
        step = np.linalg.solve((z * (each * p * (1 - p))[:, None]).T @ z + damping, z.T @ (each * (y - p)) - damping @ weights)
        weights += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return CompressionClassifier(good, bad, mean, scale, weights)


def fit_on_labels(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> CompressionClassifier:
    """Fits on at most about ``per_class`` labelled texts of each class, none of them held out.

    Texts above SAMPLE_TEXT_BYTES are not learned from, which bounds what the driver receives.
    """
    known = labels.select(F.col("doc_id"), F.col("quality")).where(F.col("quality").isin(0, 1) & ~is_held_out())
    sample, counts = sample_by_value(known, "quality", per_class)
    short = docs.select("doc_id", "text").where(F.octet_length("text") <= SAMPLE_TEXT_BYTES)
    rows = sorted(short.join(F.broadcast(sample), "doc_id").limit(4 * per_class).collect())
    total = sum(counts.values())
    return fit([r.text for r in rows], [r.quality for r in rows], {v: counts.get(v, 0) / total for v in (0, 1)} if total else None)


def score_documents(docs: DataFrame, classifier: CompressionClassifier) -> DataFrame:
    """doc_id, held_out, score and predicted of each document; other columns are not read."""
    score = classifier.column(docs.sparkSession, F.col("text"))
    scored = docs.select("doc_id", is_held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Scores all documents with a classifier learned from the labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_documents(docs, fit_on_labels(docs, spark.read.parquet(f"{folder}/labels.parquet")))
