"""Text quality by compression.

Two zstandard dictionaries are built, one from good and one from bad labelled
texts.  A text resembles the class whose dictionary compresses it better.  The
difference of the two sizes, divided by their sum, is calibrated to a probability
together with how far the text can be compressed at all, which tells repetitive
texts from prose.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careday.llm.arrow import texts_of
from careday.llm.labelled import in_fold, labelled_sample

#: Labelled documents of each class that are used at most: half for the dictionaries, half to calibrate.
FITTED_PER_CLASS = 3000
DICTIONARY_BYTES = 400_000
#: Texts are compressed in blocks of this size, so that the dictionary matters throughout.
BLOCK_BYTES = 2000
THRESHOLD = 0.7


def _dictionary(texts: list[bytes]) -> bytes:
    """A stretch from the middle of every text, of equal length as far as the texts allow."""
    share = DICTIONARY_BYTES // max(1, len(texts))
    return b"\n".join(text[max(0, (len(text) - share) // 2):][:share] for text in texts)


class CompressionMeter:
    """Measures texts with the dictionaries of both classes."""

    def __init__(self, dictionaries: tuple[bytes, bytes]):
        import zstandard

        self.compressors = []
        for raw in dictionaries:
            held = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            held.precompute_compress(level=3)
            self.compressors.append(zstandard.ZstdCompressor(level=3, dict_data=held, write_content_size=False, write_checksum=False))

    def measure(self, text: bytes) -> tuple[float, float]:
        """The normalised difference of the compressed sizes (higher: good), and the log of their share of the text."""
        blocks = [text[at:at + BLOCK_BYTES] for at in range(0, len(text), BLOCK_BYTES)]
        bad, good = (sum(len(c.compress(block)) for block in blocks) for c in self.compressors)
        return (bad - good) / max(1, bad + good), math.log((bad + good + 8) / (len(text) + 8))


@dataclass
class QualityModel:
    """Both dictionaries and the calibration of what they measure."""

    dictionaries: tuple[bytes, bytes]
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    #: Whether there were texts of both classes to learn from.
    fitted: bool = True

    @staticmethod
    def terms(measured: np.ndarray) -> np.ndarray:
        difference, share = measured.T
        return np.column_stack([difference, share, difference**2, share**2, difference * share])

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The probability that each text is good."""
        meter = CompressionMeter(self.dictionaries)
        return self.calibrated(np.array([meter.measure(text) for text in texts]).reshape(-1, 2))

    def calibrated(self, measured: np.ndarray) -> np.ndarray:
        scaled = (self.terms(measured) - self.centre) / self.spread
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + scaled @ self.weights[1:], -30, 30)))


def _logistic(terms: np.ndarray, labels: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression with an intercept, by Newton's method."""
    terms = np.column_stack([np.ones(len(terms)), terms])
    weights = np.zeros(terms.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(terms @ weights, -30, 30)))
        slope = terms.T @ (chance - labels) / len(labels) + penalty * weights
        bend = (terms * (chance * (1 - chance))[:, None]).T @ terms / len(labels) + penalty * np.eye(len(weights))
        weights -= np.linalg.solve(bend, slope)
    return weights


def fit_quality(rows: list[tuple[int, bytes]], good_share: float) -> QualityModel:
    """Fit a model to (label, text) rows; ``good_share`` is the share of good texts to expect.

    Without rows of both classes every text scores ``good_share``.
    """
    classes = [[text for label, text in rows if label == wanted] for wanted in (0, 1)]
    dictionaries = tuple(_dictionary(texts[::2]) for texts in classes)
    held = [(label, text) for label, texts in enumerate(classes) for text in texts[1::2]]
    labels = np.array([label for label, _ in held])
    odds = math.log(min(max(good_share, 1e-3), 1 - 1e-3) / (1 - min(max(good_share, 1e-3), 1 - 1e-3)))
    if len(set(labels.tolist())) < 2:
        return QualityModel(dictionaries, np.zeros(5), np.ones(5), np.array([odds, *[0.0] * 5]), fitted=False)
    meter = CompressionMeter(dictionaries)
    terms = QualityModel.terms(np.array([meter.measure(text) for _, text in held]))
    centre, spread = terms.mean(axis=0), terms.std(axis=0) + 1e-9
    weights = _logistic((terms - centre) / spread, labels)
    # The sample holds both classes in other shares than the corpus does.
    weights[0] += odds - math.log(labels.mean() / (1 - labels.mean()))
    return QualityModel(dictionaries, centre, spread, weights)


def train_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "quality", per_class: int = FITTED_PER_CLASS) -> QualityModel:
    """Fit a model to a bounded sample of the labelled documents (see ``labelled_sample``)."""
    rows = labelled_sample(docs, labels, label_column, per_class, id_column, text_column)
    share = labels.agg(F.avg(F.col(label_column).cast("double"))).first()[0]
    return fit_quality([(row.label, row.text.encode()) for row in rows], 0.5 if share is None else share)


def quality_score(spark: SparkSession, model: QualityModel, text: Column) -> Column:
    """The probability that a text is good, from the whole text; null counts as empty."""
    held = spark.sparkContext.broadcast(model)
    meters: list[CompressionMeter] = []

    def score(texts: pa.Array) -> pa.Array:
        if not meters:
            meters.append(CompressionMeter(held.value.dictionaries))
        measured = [meters[0].measure(text or b"") for text in texts_of(texts)]
        return pa.array(held.value.calibrated(np.array(measured, float).reshape(-1, 2)), pa.float64())

    return F.arrow_udf(score, "double")(text)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learned without a quarter of the labels that is held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = in_fold("doc_id", 4, 2)
    model = train_quality(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
