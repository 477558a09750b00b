"""Helpers: DuckDB views over a data folder and order-free result comparison."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

RAW_TABLES = ["admissions", "icustays", "transfers", "chartevents", "d_items", "labevents", "diagnoses_icd",
              "d_icd_diagnoses", "procedures_icd", "d_icd_procedures", "drgcodes", "prescriptions", "inputevents", "datetimeevents", "outputevents",
              "microbiologyevents"]

SQL_DIR = Path(__file__).resolve().parent.parent / "careday" / "plans"


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def canon(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def sql_rows(con, sql: str):
    res = con.execute(sql)
    return [d[0] for d in res.description], res.fetchall()


def assert_same(df, con, sql: str) -> None:
    """The DataFrame equals the SQL result as a multiset of rows, with the same columns."""
    cols, expected = sql_rows(con, sql)
    assert df.columns == cols
    got = canon(tuple(r) for r in df.collect())
    want = canon(expected)
    only_got, only_want = got - want, want - got
    assert not only_got and not only_want, (
        f"{sum(only_got.values())} rows only in Spark, e.g. {list(only_got)[:3]}; "
        f"{sum(only_want.values())} rows only in SQL, e.g. {list(only_want)[:3]}")


def frame(spark, table: str, rows: list[dict]):
    """A raw table built from dicts (missing columns null), with file order
    following the list order."""
    from pyspark.sql import functions as F
    from careday.keys import SRC
    from careday.sources.schemas import SCHEMAS
    schema = SCHEMAS[table]
    data = [tuple(r.get(f.name) for f in schema.fields) + (i,) for i, r in enumerate(rows)]
    from pyspark.sql.types import LongType, StructField, StructType
    full = StructType(list(schema.fields) + [StructField("_pos", LongType())])
    df = spark.createDataFrame(data, full)
    return df.withColumn(SRC, F.struct(F.lit("made-up").alias("file"), F.col("_pos").alias("row"))).drop("_pos")


def ts(text: str):
    return dt.datetime.fromisoformat(text)
