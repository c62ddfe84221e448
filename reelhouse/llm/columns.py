"""Add columns that Python computes from one text column, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def with_computed(rows: DataFrame, column: str, compute: Callable[[str | None], tuple], fields: str) -> DataFrame:
    """``rows`` with ``fields`` (a DDL string) added, one value each from ``compute(row[column])``.

    A column of ``rows`` that has the name of a new field is replaced.
    """
    new = StructType.fromDDL(fields)
    rows = rows.drop(*new.names)
    schema = StructType([*rows.schema.fields, *new.fields])
    at, kinds = rows.columns.index(column), to_arrow_schema(new)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [compute(value.as_py()) for value in batch.column(at)]
            values = zip(*made, strict=True) if made else [()] * len(kinds)
            columns = [pa.array(v, f.type) for v, f in zip(values, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *kinds.names])

    return rows.mapInArrow(run, schema)
