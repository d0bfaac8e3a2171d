"""Adding computed columns to a table, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from retentio.llm.units import slices


def add_columns(df: DataFrame, source: str, fields: str, compute: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """``df`` with the columns ``fields`` (a DDL string) that ``compute`` makes from column ``source``.

    ``compute`` gets parts of the column of a few megabytes. Columns of ``df`` that bear
    one of the new names are replaced.
    """
    new = T._parse_datatype_string(fields)
    kept = [f for f in df.schema.fields if f.name not in new.names or f.name == source]
    if source in new.names:
        raise ValueError(f"the result column {source} has the name of the text column")
    names = [f.name for f in kept] + new.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, source):
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), *compute(batch.column(source))], names=names)

    return df.select(*(df[f.name] for f in kept)).mapInArrow(run, T.StructType([*kept, *new.fields]))
