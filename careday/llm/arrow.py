"""Run a Python function over whole texts, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


#: Texts held as Python objects at once.
SLICE_ROWS = 512


def slices(batch: pa.RecordBatch | pa.Array) -> Iterator[pa.RecordBatch | pa.Array]:
    """The batch in parts of ``SLICE_ROWS``, which share its memory."""
    return (batch.slice(at, SLICE_ROWS) for at in range(0, len(batch), SLICE_ROWS))


def texts_of(column: pa.Array) -> Iterator[bytes | None]:
    """The texts of a column as UTF-8 bytes, a few at a time."""
    return (text for part in slices(column) for text in part.cast(pa.binary()).to_pylist())


def map_texts(docs: DataFrame, id_column: str, text_column: str, results: StructType,
              prepare: Callable[[], Callable[[bytes], tuple]]) -> DataFrame:
    """One row per document: its id, then the columns of ``results`` computed from its text.

    ``prepare`` runs once per task and returns the function that is applied to
    each text, given as UTF-8 bytes (a null text is empty).  The id keeps its
    name and type.  Only these two columns are read and sent to Python.
    """
    schema = StructType([StructField(id_column, docs.schema[id_column].dataType), *results.fields])
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        kinds = [to_arrow_type(field.dataType) for field in results.fields]
        compute = prepare()
        for batch in (part for whole in batches for part in slices(whole)):
            rows = [compute(text or b"") for text in batch.column(1).cast(pa.binary()).to_pylist()]
            columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
            made = [pa.array(values, kind) for values, kind in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], names=names)

    return docs.select(F.col(id_column), F.col(text_column).cast("string")).mapInArrow(run, schema)
