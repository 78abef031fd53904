"""Run a Python function over whole texts, a few rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Rows handed to a function at once; keeps a worker's memory at a few hundred texts.
ROWS = 256

#: A word is a run of characters other than these six (space, tab, line feed, vertical tab, form feed, carriage return).
BLANKS = r"[ \t\n\x0B\f\r]+"


def map_rows(df: DataFrame, convert: Callable[..., dict], schema: str | StructType) -> DataFrame:
    """``convert`` gets the columns of ``df`` as lists (up to ``ROWS`` rows)
    and returns the columns of ``schema`` as lists of one length, which may
    differ from the input's."""
    arrow = to_arrow_schema(StructType.fromDDL(schema) if isinstance(schema, str) else schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                found = convert(*(column.to_pylist() for column in batch.slice(at, ROWS).columns))
                yield pa.RecordBatch.from_arrays([pa.array(found[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


def word_count(text):
    """Number of words of a text column, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t\n\x0B\f\r]+")), F.lit(0)).cast("long")
