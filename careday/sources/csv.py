"""Headered CSV extracts: read as text, then typed by an explicit schema.

Hospital extracts often arrive as CSV.  Every field is read as text and then
converted column by column with ``try_cast``: a junk value becomes null instead
of failing the job.  Placeholder tokens count as missing.  Integer ids may be
written as ``123.0`` and are accepted when whole.  Each row keeps its position
in the files (``src_order``), taken at the scan before any shuffle.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, LongType, StringType, StructField, StructType, TimestampNTZType

from careday.keys import SRC
from careday.sources.records import csv_records
from careday.sources.schemas import SCHEMAS
from careday.sources.store import EMPTY_TEXT, replace_table
from careday.sources.tables import NOTHING_STORED, require_columns, table_path

# Text read as missing by default: the usual CSV placeholders for "no value"
# (as the common pandas reader treats them).
DEFAULT_NULL_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
                       "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]


def csv_order() -> Column:
    """File position of a CSV row: file, block start, then the row's id within its
    read task (ids grow with the row order inside a task)."""
    return F.struct(F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.file_block_start").alias("block"),
                    F.monotonically_increasing_id().alias("row"))


def whole_number(text: Column) -> Column:
    """A 64-bit integer from text such as ``42`` or ``42.0``; null unless whole."""
    d = F.trim(text).try_cast("decimal(38,6)")
    return F.when(d == F.floor(d), d.try_cast("long"))


def typed(text: Column, dtype: DataType) -> Column:
    if isinstance(dtype, StringType):
        return text
    if isinstance(dtype, LongType):
        return whole_number(text)
    return F.trim(text).try_cast(dtype)


def _text_rows(spark: SparkSession, path: str, multi_line: bool) -> DataFrame:
    """The fields of headered CSV files as text, and ``src_order``; quoted empty fields come back as ``EMPTY_TEXT``."""
    options = {"escape": '"', "nullValue": "", "emptyValue": EMPTY_TEXT}
    reader = spark.read.options(header=True, inferSchema=False, **options)
    if not multi_line:
        return reader.csv(path).withColumn(SRC, csv_order())
    columns = reader.options(multiLine=True, lineSep="\n").csv(path).columns
    schema = StructType([StructField(name, StringType()) for name in columns])
    fields = F.from_csv("text", schema.toDDL(), options | {"multiLine": "true", "lineSep": "\n"})
    return csv_records(spark, path).select(fields.alias("_f"), F.struct("file", "block", "row").alias(SRC)).select("_f.*", SRC)


def _field(name: str, tokens: list[str]) -> Column:
    """A field's text, null when absent or a placeholder."""
    text = F.when(F.col(f"`{name}`") == EMPTY_TEXT, "").otherwise(F.col(f"`{name}`"))
    return F.when(~text.isin(tokens), text) if tokens else text


def read_csv(spark: SparkSession, path: str, schema: StructType, null_tokens: list[str] | None = None,
             ordered: bool = True, multi_line: bool = False) -> DataFrame:
    """Read headered CSV files as the columns of ``schema``.

    Columns of the schema absent from the header read as null; other header
    columns are dropped.  A doubled quote inside quotes is a quote.  Large files
    are split over tasks, also where quoted fields span lines; that takes
    ``multi_line``, and a pass over the files to find where records start.
    """
    tokens = DEFAULT_NULL_TOKENS if null_tokens is None else null_tokens
    text = _text_rows(spark, path, multi_line)
    cols = [(typed(_field(f.name, tokens), f.dataType) if f.name in text.columns else F.lit(None).cast(f.dataType))
            .alias(f.name) for f in schema.fields]
    return text.select(*cols, *([SRC] if ordered else []))


def ingest_csv(spark: SparkSession, path: str, schema: StructType, folder: str, keys: list[str],
               required: list[str] | None = None, null_tokens: list[str] | None = None,
               multi_line: bool = True) -> DataFrame:
    """Load a CSV extract once into a typed table under ``folder`` and return its usable rows.

    Columns are matched by name.  A missing key or ``required`` column fails the
    job; other absent columns are null.  Rows lacking a key, or whose key or time
    cannot be read, are set aside in the partition ``rejected=true`` with the
    reason.  Text is kept as written, unless ``null_tokens`` names placeholders."""
    text = _text_rows(spark, path, multi_line)
    require_columns(text.columns, [*keys, *(required or [])], path)
    tokens = null_tokens or []
    present = [f for f in schema.fields if f.name in text.columns]
    values = {f.name: typed(_field(f.name, tokens), f.dataType) for f in present}
    reasons = [F.when(_field(k, tokens).isNull(), F.lit(f"no {k}")) for k in keys]
    reasons += [F.when(_field(f.name, tokens).isNotNull() & values[f.name].isNull(),
                       F.concat(F.lit(f"unreadable {f.name}: "), _field(f.name, tokens)))
                for f in present if f.name in keys or isinstance(f.dataType, TimestampNTZType)]
    cols = [values.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields]
    rows = text.select(*cols, SRC, F.coalesce(*reasons).alias("reason"))
    replace_table(rows.withColumn("rejected", F.col("reason").isNotNull()), folder, partition_by=["rejected"])
    kind = StructType([*rows.schema.fields, StructField("rejected", BooleanType())])
    return spark.read.schema(kind).parquet(folder).where(~F.col("rejected")).drop("rejected", "reason")


def load_csv_folder(spark: SparkSession, csv_dir: str, data_dir: str, null_tokens: list[str] | None = None) -> list[str]:
    """Load every known extract ``<csv_dir>/<table>.csv`` into ``<data_dir>/<table>.parquet``.

    Every job of the library then runs on ``data_dir``.  Rows keep their order in the files.
    Values that can't be read are null.  Returns the tables that were found; a table that
    ``data_dir`` already holds makes the load fail."""
    loaded = []
    for name, schema in SCHEMAS.items():
        path = f"{csv_dir.rstrip('/')}/{name}.csv"
        try:
            rows = read_csv(spark, path, schema, null_tokens=null_tokens, multi_line=True)
        except AnalysisException as error:
            if error.getCondition() in NOTHING_STORED:
                continue
            raise
        replace_table(rows.repartitionByRange(SRC).sortWithinPartitions(SRC).drop(SRC), table_path(data_dir, name))
        loaded.append(name)
    return loaded


def coerce_keys(df: DataFrame, keys: list[str], required: list[str] | None = None) -> DataFrame:
    """Ids as 64-bit integers (junk becomes null); rows lacking a key or a
    required column are dropped."""
    cols = []
    for c in df.columns:
        if c in keys and not isinstance(df.schema[c].dataType, LongType):
            cols.append(whole_number(F.col(c).cast("string")).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols).dropna(subset=list(keys) + list(required or []))
