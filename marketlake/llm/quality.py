"""Quality scores from compression with dictionaries of good and bad text."""

from __future__ import annotations

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Bounds of the labelled sample: texts of each class in the dictionaries, their characters together, and texts for
# calibration.
DICTIONARY_TEXTS = 2000
DICTIONARY_SIZE = 1_200_000
CALIBRATION_TEXTS = 8000
# Texts are compressed block by block, so that the dictionary counts all through a long one.
BLOCK = 512
LEVEL = 3
# Added to the length that a size difference is divided by: a few words say little.
DAMPING = 100


class CompressionModel:
    """How much better a text compresses with a dictionary of good texts than with one of bad texts."""

    def __init__(self, good: bytes, bad: bytes, curve: tuple[float, ...] = ()):
        self.good, self.bad, self.curve = good, bad, curve
        self.compressors = None

    def __reduce__(self):
        return CompressionModel, (self.good, self.bad, self.curve)

    def gain(self, text: str) -> float:
        """The difference of the compressed sizes over the text's size."""
        if self.compressors is None:
            self.compressors = []
            for sample in (self.good, self.bad):
                dictionary = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                dictionary.precompute_compress(level=LEVEL)
                self.compressors.append(zstandard.ZstdCompressor(
                    level=LEVEL, dict_data=dictionary, write_content_size=False, write_dict_id=False))
        data = text.encode()
        good, bad = (sum(len(c.compress(data[n:n + BLOCK])) for n in range(0, len(data), BLOCK))
                     for c in self.compressors)
        return (bad - good) / (len(data) + DAMPING)

    def calibrated(self, gains: np.ndarray, labels: np.ndarray) -> CompressionModel:
        """With a logistic curve through the labelled gains, fitted by Newton steps with a small ridge."""
        centre, spread = float(gains.mean()), float(gains.std()) or 1.0
        x = _features(gains, centre, spread)
        w = np.zeros(x.shape[1])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            step = np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(len(w)), x.T @ (labels - p) - 0.1 * w)
            w += step
            if np.abs(step).max() < 1e-6:
                break
        return CompressionModel(self.good, self.bad, (centre, spread, *w.tolist()))

    def scores(self, texts: pd.Series) -> pd.Series:
        """For each text, the probability that a text of its gain is good."""
        centre, spread, *w = self.curve
        gains = np.array([self.gain(t) for t in texts], float)
        return pd.Series(1 / (1 + np.exp(-np.clip(_features(gains, centre, spread) @ w, -30, 30))))


def _features(gains: np.ndarray, centre: float, spread: float) -> np.ndarray:
    return np.stack([np.ones(len(gains)), np.clip((gains - centre) / spread, -4, 4)], axis=1)


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality") -> CompressionModel | float:
    """Learn from labelled documents; labels other than 0 and 1 don't count.

    The dictionaries hold excerpts of up to DICTIONARY_TEXTS texts of each class, and up to CALIBRATION_TEXTS other
    texts fit the curve, all drawn by a hash of their id. If a class has no text, the share of good labels is returned
    instead, 0.5 if there are none.
    """
    label = F.col(label_col).cast("int")
    known = (labels.where(label.isin(0, 1)).groupBy(F.col(id_col).alias("doc_id")).agg(F.max(label).alias("label"))
             .withColumn("draw", F.xxhash64("doc_id")))
    shown, kept = known.where("draw % 3 != 0"), known.where("draw % 3 = 0")
    bad, good = (shown.where(F.col("label") == k).orderBy("draw").limit(DICTIONARY_TEXTS) for k in (0, 1))
    each = F.lit(DICTIONARY_SIZE) / F.count("*").over(Window.partitionBy("label"))
    sample = (bad.union(good).withColumn("excerpt", each.cast("int"))
              .union(kept.orderBy("draw").limit(CALIBRATION_TEXTS).withColumn("excerpt", F.lit(0))))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("text != ''")
    # The sample is bounded by its limits, a few hundred kB.
    drawn = texts.join(F.broadcast(sample), "doc_id").dropDuplicates(["draw"])
    room = F.greatest(F.length("text") - F.col("excerpt"), F.lit(0)) + 1
    start = F.pmod(F.xxhash64("doc_id", F.lit("excerpt")), room).cast("int") + 1
    excerpts = (drawn.where("excerpt > 0").select("label", "draw", F.substr("text", start, "excerpt").alias("text"))
                .orderBy("draw").collect())
    good, bad = ("".join(r.text for r in excerpts if r.label == k).encode() for k in (1, 0))
    size = min(len(good), len(bad))
    model = CompressionModel(good[:size], bad[:size])
    shared = docs.sparkSession.sparkContext.broadcast(model)
    gain = F.pandas_udf(lambda s: s.map(shared.value.gain).astype(float), "double")
    points = drawn.where("excerpt = 0").select("label", gain("text").alias("gain")).collect() if size else []
    if not points:
        share = known.agg(F.avg("label")).first()[0]
        return 0.5 if share is None else share
    return model.calibrated(np.array([p.gain for p in points]), np.array([p.label for p in points], float))


def quality_score(spark: SparkSession, model: CompressionModel | float, text: Column) -> Column:
    """The score of each whole text, 0 to 1; a null text counts as empty."""
    if isinstance(model, float):
        return F.lit(model)
    shared = spark.sparkContext.broadcast(model)
    return F.pandas_udf(lambda s: shared.value.scores(s), "double")(F.coalesce(text, F.lit("")))
