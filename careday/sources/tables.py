"""Reading raw tables.

Every scan attaches ``src_order``, the row's position in its source files
(``struct<file, row>`` from Parquet's hidden ``_metadata`` column).  Spark has no
row order, so every "first" or "last in file order" rule orders by this column
explicitly.  Column pruning drops it when a plan does not use it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from careday.keys import SRC
from careday.sources.schemas import SCHEMAS


# Spark's error conditions for a path that is absent and for one without files.
NOTHING_STORED = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


class MissingColumnsError(ValueError):
    """A source lacks a column the job cannot work without."""


def table_path(data_dir: str, name: str) -> str:
    """The Parquet path of one table in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def file_order() -> Column:
    """Position of each row in its files; valid only directly on a file scan."""
    return F.struct(F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.row_index").alias("row"))


def stored_columns(spark: SparkSession, path: str) -> list[str]:
    """Column names stored in a Parquet table (reads footers only)."""
    return spark.read.parquet(path).columns


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Whether the folder holds a table; any failure but its absence is raised."""
    try:
        return bool(stored_columns(spark, table_path(data_dir, name)))
    except AnalysisException as error:
        if error.getCondition() in NOTHING_STORED:
            return False
        raise


def require_columns(found: list[str], required: list[str], what: str) -> None:
    """Fail when a required column is absent."""
    missing = [c for c in required if c not in found]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")


def read_table(spark: SparkSession, data_dir: str, name: str, required: list[str] | None = None,
               schema: StructType | None = None, ordered: bool = True) -> DataFrame:
    """Scan one raw table with its explicit schema, plus ``src_order`` when ``ordered``.

    Jobs that never look at file order read without it, so their scans do not
    carry the hidden file metadata columns.  With ``required``, the stored
    columns are checked first and a missing one fails the job; columns of the
    schema absent from the files read as null.
    """
    path = table_path(data_dir, name)
    schema = schema or SCHEMAS[name]
    if required:
        require_columns(stored_columns(spark, path), required, name)
    df = spark.read.schema(schema).parquet(path)
    return df.withColumn(SRC, file_order()) if ordered else df


def conform_schema(df: DataFrame, required: list[str], optional: dict[str, DataType],
                   what: str = "input") -> DataFrame:
    """Keep the wanted columns that exist; add absent optional ones as typed nulls.

    Fails when a required column is absent.  Extra columns are dropped, except
    ``src_order``.
    """
    require_columns(df.columns, required, what)
    cols = [F.col(c) for c in required]
    for name, dtype in optional.items():
        cols.append(F.col(name) if name in df.columns else F.lit(None).cast(dtype).alias(name))
    if SRC in df.columns:
        cols.append(F.col(SRC))
    return df.select(*cols)
