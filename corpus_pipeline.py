"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame.  All stages
but the last return documents with the columns they came with; the result of each
is written as Parquet and read again as the next one's documents.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careday.llm import boilerplate, decontaminate, packing, quality, simhash
from careday.session import checkpoint_root


def _with_length(docs: DataFrame) -> DataFrame:
    """Documents whose text changed, with ``n_chars`` up to date."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; all of them if the labels don't hold both classes to learn from."""
    model = quality.train_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    if not model.fitted:
        return docs
    return docs.where(quality.quality_score(spark, model, F.col("text")) >= quality.THRESHOLD)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that are common on their source."""
    return _with_length(boilerplate.drop_boilerplate(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near-duplicates, with the smallest id; null ids come last."""
    row = "_".join(["row", *docs.columns])  # no column has this name
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))
    keyed = docs.withColumn(row, key)
    groups = simhash.near_duplicates(keyed, row)
    first = groups.where(F.col(row) == F.col("component_id")).groupBy(row).count().checkpoint()
    once = keyed.join(first.where("count = 1"), row, "left_semi")
    repeated = keyed.join(first.where("count > 1"), row, "left_semi").dropDuplicates([row])
    return once.union(repeated).select(*docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark; those that mostly consist of them go."""
    return _with_length(decontaminate.decontaminate(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The tokens of all documents in training sequences, one row per piece."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; their results stay in the checkpoint folder."""
    folder = f"{checkpoint_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
