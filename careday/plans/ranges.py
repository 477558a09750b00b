"""Reference ranges of lab items, kept current as batches of results arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careday.functions.text import resolve_numeric_first
from careday.plans.common import raw
from careday.session import job_folder
from careday.sources.store import append_batch, read_batches

#: Quantiles of the range: its lower end, the median and its upper end.
RANGE = {"p025": 0.025, "p500": 0.5, "p975": 0.975}
#: Size of a sketch.  With 1600, a rank is off by about 0.2 % of the rows (99 % of the time); 1 % is never seen.
SKETCH_SIZE = 1600


class ReferenceRanges:
    """A small quantile sketch per lab item, unit and batch, stored under ``path``.

    A batch is summarised once and never read again.  A repeated batch replaces its own
    sketches, so it counts once.  Sketches merge in any order within the same error."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def add(self, batch_id: int, labs: DataFrame) -> None:
        """Summarise a batch of lab results; those without a number don't count."""
        numbers = labs.select("itemid", "valueuom", resolve_numeric_first("valuenum", "value").alias("number")).where("number IS NOT NULL")
        sketches = numbers.groupBy("itemid", "valueuom").agg(F.count("*").alias("n_results"), F.kll_sketch_agg_double("number", SKETCH_SIZE).alias("sketch"))
        append_batch(sketches, self.path, batch_id)

    def read(self) -> DataFrame:
        """Per item and unit: the number of results and the range that holds the middle 95 % of them."""
        merged = read_batches(self.spark, self.path).groupBy("itemid", "valueuom").agg(
            F.sum("n_results").alias("n_results"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
        return merged.select("itemid", "valueuom", "n_results",
                             *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in RANGE.items()])


def lab_reference_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reference ranges over all lab results in ``data_dir``, outpatients included."""
    ranges = ReferenceRanges(spark, job_folder(spark, "lab_reference_ranges"))
    ranges.add(0, raw(spark, data_dir, "labevents"))
    return ranges.read()
