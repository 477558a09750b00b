"""Bounded samples of labelled documents, to fit small models on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Longer texts are not used for fitting; every text is scored.
LONGEST_FITTED = 30_000


def in_fold(id_column: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` parts by the CRC-32 of its id as text."""
    return F.crc32(F.col(id_column).cast("string")) % folds == fold


def labelled_sample(docs: DataFrame, labels: DataFrame, label_column: str, per_class: int, id_column: str = "doc_id",
                    text_column: str = "text", extra: tuple[str, ...] = ()) -> list:
    """Up to ``per_class`` rows for label 0 and for label 1: ``label``, ``text`` and ``extra`` columns.

    The sample depends only on the ids: the labelled documents whose hashed ids
    come first, in that order.  Null labels, null texts and texts of more than
    ``LONGEST_FITTED`` characters are left out, so the result holds at most
    twice ``per_class`` times that many characters.
    """
    order = F.xxhash64(F.lit("sample"), F.col(id_column))
    known = labels.select(F.col(id_column), F.col(label_column).cast("int").alias("label"))
    texts = docs.select(F.col(id_column), F.col(text_column).alias("text"), *extra).where(F.length("text") <= LONGEST_FITTED)
    # Only the ids meet the labels; the texts are read for those drawn.
    there = texts.select(id_column).join(known, id_column)
    drawn = [there.where(F.col("label") == label).distinct().orderBy(order, id_column).limit(per_class) for label in (0, 1)]
    found = texts.join(F.broadcast(drawn[0].union(drawn[1])), id_column).withColumn("order", order)
    return [row for label in (0, 1) for row in found.where(F.col("label") == label).orderBy("order", "text").limit(per_class).collect()]
