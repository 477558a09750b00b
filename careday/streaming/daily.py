"""Daily features kept current while events arrive as a stream.

Events are read with Structured Streaming from a file source.  Each micro-batch
is summarized per admission day and merged into the stored aggregate buffers of
the days it touches (see ``careday.plans.incremental``), so Spark keeps no
streaming state, however many days there are.  A restart resumes from the
progress in the checkpoint; a replayed micro-batch rewrites its own batch in the
store, so no row counts twice.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from careday.keys import SRC
from careday.operators.codes import bounded_broadcast
from careday.plans.incremental import BufferedDays
from careday.sources.tables import file_order


def stream_path(path: str) -> str:
    """A path a file stream accepts: a folder as is, a single file as an exact glob."""
    if path.endswith(".parquet") and not path.endswith("/"):
        return re.sub(r"(.)$", r"[\1]", path)
    return path


def read_event_stream(spark: SparkSession, path: str, schema: StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet events with an explicit schema and each row's file position."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path)).withColumn(SRC, file_order())


def run_daily_stream(events: DataFrame, bounds: DataFrame, days: BufferedDays, checkpoint: str) -> DataFrame:
    """Merge all available input of the stream into the stored days and return their features."""
    query = (events.writeStream.foreachBatch(lambda batch, batch_id: days.apply(batch_id, batch, bounds))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return days.features()


def lab_daily_stream_from(spark: SparkSession, events_path: str, bounds: DataFrame, folder: str) -> DataFrame:
    """Pooled daily lab features over a stream of lab result files.

    "Last" values follow chart time (null times last), ties by labevent_id, so
    the result does not depend on how rows are split into files."""
    from careday.plans.labs import lab_measures
    from careday.sources.schemas import SCHEMAS
    events = read_event_stream(spark, events_path, SCHEMAS["labevents"])
    measures = lab_measures(tie="labevent_id")
    days = BufferedDays(spark, f"{folder}/store", measures, F.col("charttime"))
    return run_daily_stream(events, bounds, days, f"{folder}/checkpoint")


def chart_item_daily_stream_from(spark: SparkSession, events_path: str, bounds: DataFrame, d_items: DataFrame,
                                 folder: str) -> DataFrame:
    """Chart item day values (every chart item of the dictionary) over a stream
    of chart files: the greatest number, else the last charted text.  Of rows
    charted at the same time, the one stored last counts, then the greatest text."""
    from careday.plans.chart import ARRIVAL_FREE, dictionary_slice, finish_item_values, item_value_measures
    from careday.sources.schemas import SCHEMAS
    items = bounded_broadcast(dictionary_slice(d_items, "chartevents"))
    events = read_event_stream(spark, events_path, SCHEMAS["chartevents"]).join(items, "itemid", "left_semi")
    days = BufferedDays(spark, f"{folder}/store", item_value_measures(F.struct(*ARRIVAL_FREE)), F.col("charttime"), ["itemid"])
    return finish_item_values(run_daily_stream(events, bounds, days, f"{folder}/checkpoint"), days.keys)


def lab_daily_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The lab results table of ``data_dir`` read as a stream into day features.

    Progress and day rows are kept in ``folder``; a later call with the same
    folder, also from another process, goes on from there.  Without one, each
    call starts afresh."""
    from careday.plans.common import bounds
    from careday.session import job_folder
    from careday.sources.tables import table_path
    return lab_daily_stream_from(spark, table_path(data_dir, "labevents"), bounds(spark, data_dir),
                                 folder or job_folder(spark, "lab_daily_stream"))


def chart_item_daily_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The chart table of ``data_dir`` read as a stream into item day values (``folder`` as in ``lab_daily_stream``)."""
    from careday.plans.common import bounds, table
    from careday.session import job_folder
    from careday.sources.tables import table_path
    return chart_item_daily_stream_from(spark, table_path(data_dir, "chartevents"), bounds(spark, data_dir),
                                        table(spark, data_dir, "d_items"),
                                        folder or job_folder(spark, "chart_item_daily_stream"))
