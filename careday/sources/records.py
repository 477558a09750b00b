"""Records of CSV files whose quoted fields span lines, read by many tasks at once.

A line starts a record exactly if an even number of quotes stands before it in its file.
Counting the quotes of every block tells each task whether its block starts inside a
quoted field; from there it follows the quotes line by line.  A record that crosses the
end of a block is put together from its pieces afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PIECES = "file string, block long, row long, text string, starts boolean, ends boolean"


class BlockReader:
    """Joins the lines of a task's blocks to records, leaving those that cross a block's end in pieces."""

    def __init__(self, inside: set[tuple[str, int]]):
        self.inside = inside
        self.block: tuple[str, int] | None = None
        self.rows: list[tuple] = []

    def _enter(self, block: tuple[str, int]) -> None:
        self.leave()
        self.block, self.open = block, block in self.inside
        self.lines, self.first, self.starts = [], None, not self.open

    def _emit(self, ends: bool) -> None:
        self.rows.append((*self.block, self.first, "\n".join(self.lines), self.starts, ends))
        self.lines, self.first, self.starts = [], None, True

    def leave(self) -> None:
        """The end of a block: what is left unfinished goes on in the next one."""
        if self.block and self.lines:
            self._emit(False)

    def add(self, block: tuple[str, int], row: int, line: str) -> None:
        if block != self.block:
            self._enter(block)
        self.lines.append(line)
        self.first = row if self.first is None else self.first
        self.open ^= line.count('"') % 2 == 1
        if not self.open:
            self._emit(True)

    def taken(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * 6
        self.rows = []
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.bool_()]
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)],
                                          names=["file", "block", "row", "text", "starts", "ends"])


def _join_lines(inside: set[tuple[str, int]]):
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = BlockReader(inside)
        for batch in batches:
            for file, block, row, line in zip(*(column.to_pylist() for column in batch.columns)):
                reader.add((file, block), row, line)
            yield reader.taken()
        reader.leave()
        yield reader.taken()
    return join


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The raw text of every record but the headers, with its position: ``file``, ``block``, ``row``, ``text``.

    ``row`` grows within a block.  Files are split into blocks as Spark splits any text
    (``spark.sql.files.maxPartitionBytes``).  Only the positions of blocks that start inside
    quotes come to the driver.  Blank lines between records are skipped."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"), F.col("value").alias("text"))
    quotes = lines.groupBy("file", "block").agg(F.sum(F.length("text") - F.length(F.replace("text", F.lit('"'), F.lit("")))).alias("n"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    inside = {(r.file, r.block) for r in quotes.withColumn("n", F.sum("n").over(earlier)).where("n % 2 = 1").collect()}
    records = lines.mapInArrow(_join_lines(inside), PIECES)
    if inside:
        pieces = records.where("NOT (starts AND ends)")
        in_file = Window.partitionBy("file").orderBy("block", "row").rowsBetween(Window.unboundedPreceding, 0)
        part = F.struct("block", "row", "text")
        joined = (pieces.withColumn("record", F.count_if("starts").over(in_file)).groupBy("file", "record")
                  .agg(F.sort_array(F.collect_list(part)).alias("parts"))
                  .select("file", F.col("parts")[0]["block"].alias("block"), F.col("parts")[0]["row"].alias("row"), F.array_join("parts.text", "\n").alias("text")))
        records = records.where("starts AND ends").select("file", "block", "row", "text").union(joined)
    # The header is the first record of the first block, whose row ids are the least of the file's first task.
    headers = lines.where("block = 0").groupBy("file").agg(F.min("row").alias("row"))
    rest = records.join(headers, ["file", "row"], "left_anti").where(F.trim("text") != "")
    return rest.select("file", "block", "row", F.regexp_replace("text", "\r$", "").alias("text"))
