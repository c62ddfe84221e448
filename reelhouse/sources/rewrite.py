"""Replace partitions of a stored table in place, so that a stop at any moment loses nothing.

Spark deletes an old partition before it moves the new one in.  So the new rows are written
to the shared folder first, and a note beside the table says where they are.  Whoever works
on the table next calls ``finish``, which carries out an exchange that the note still names.
Doing that twice gives the same table.  Tables have one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse import schemas
from reelhouse.sources import lake
from reelhouse.sources.storage import fresh_dir, path_exists

#: Where the new rows are, the values that name each partition to be emptied, whether rows say which file is theirs,
#: and the values that name each partition to be filled.
NOTE = "staged string, emptied array<array<string>>, dealt boolean, filled array<array<string>>"
#: A column of staged rows that have a file each within their partition.
FILE = "__file"


def write_note(spark: SparkSession, path: str, rows: list[tuple], schema: str, mode: str = "overwrite") -> None:
    """Replaces a note, or adds to it.  Readers of the table around it don't see the folder.

    A stop while it is replaced leaves none, so replace a note only when it is done with.
    """
    spark.createDataFrame(rows, schema).coalesce(1).write.mode(mode).json(path)


def read_note(spark: SparkSession, path: str, schema: str) -> list:
    return spark.read.schema(schema).json(path).collect() if path_exists(spark, path) else []


def _note_of(path: str) -> str:
    return f"{path.rstrip('/')}/_exchange"


def store(rows: DataFrame, partitions: Sequence[str], unmoved: DataFrame | None = None) -> str:
    """Writes rows that may become content of a table, apart by partition, and returns the folder.

    ``unmoved`` are further rows, read from files of one partition each, which needn't be gathered.
    """
    folder = fresh_dir(rows.sparkSession, "exchange")
    write = lambda part: part.write.mode("append").option("compression", "zstd").partitionBy(*partitions).parquet(folder)
    write(rows.hint("rebalance", *partitions))
    if unmoved is not None:
        with lake.small_reads(unmoved.sparkSession):
            write(unmoved)
    return folder


def stage(rows: DataFrame, path: str, partitions: Sequence[str], touched: DataFrame, unmoved: DataFrame | None = None) -> None:
    """Writes ``rows`` down as the new content of the partitions ``touched``, which don't change yet.

    ``rows`` may come from the table itself.  A touched partition without rows will be emptied.
    Rows of a partition that have the same ``FILE``, if there is that column, go to one file.
    For ``unmoved`` see ``store``.
    """
    if FILE in rows.columns:
        staged = fresh_dir(rows.sparkSession, "exchange")
        rows.write.option("compression", "zstd").parquet(staged)
    else:
        staged = store(rows, partitions, unmoved)
    stage_stored(staged, rows.schema, path, partitions, touched)


def _named(rows: DataFrame, partitions: Sequence[str]) -> set[tuple[str | None, ...]]:
    """The partitions of ``rows`` as folders name them; at most as many as the table has."""
    # an empty text is stored as NULL
    return {tuple(None if value is None or value == "" else str(value) for value in row) for row in rows.select(*partitions).distinct().collect()}


def stage_stored(staged: str, schema: T.StructType, path: str, partitions: Sequence[str], touched: DataFrame) -> None:
    """As ``stage``, with rows that are in the folder ``staged`` already; those of other partitions stay out."""
    spark = touched.sparkSession
    places = _named(touched, partitions)
    filled = places & _named(spark.read.schema(schema).parquet(staged), partitions)
    write_note(spark, _note_of(path), [(staged if filled else None, _listed(places - filled), FILE in schema.names, _listed(filled))], NOTE)


def _listed(places: set[tuple[str | None, ...]]) -> list[list[str | None]]:
    return sorted(map(list, places), key=str)


def finish(spark: SparkSession, path: str, schema: T.StructType, partitions: Sequence[str]) -> None:
    """Exchanges the partitions that ``stage`` wrote down, if any are left."""
    for note in read_note(spark, _note_of(path), NOTE):
        if note.staged:
            staged = T.StructType([*schema.fields, T.StructField(FILE, T.IntegerType())]) if note.dealt else schema
            one = lambda values: reduce(Column.__and__, (F.col(p).cast("string").eqNullSafe(F.lit(v)) for p, v in zip(partitions, values, strict=True)))
            rows = lake.read_table(spark, note.staged, staged).where(reduce(Column.__or__, map(one, note.filled)))
            lake.write_partitioned(rows, path, partitions, **({"file_column": FILE, "max_records_per_file": 0} if note.dealt else {"together": True}))
        empty_partitions(spark, path, schema, partitions, note.emptied)
        write_note(spark, _note_of(path), [], NOTE)


def empty_partitions(spark: SparkSession, path: str, schema: T.StructType, partitions: Sequence[str], emptied: Sequence[Sequence[str | None]]) -> None:
    """Empties the listed partitions with an overwrite of no rows, so that Spark removes their files.

    Partition columns are declared as strings, which is how folders name their values and the
    only type that may be NULL there.
    """
    if not emptied:
        return
    view = f"reelhouse_lake_{uuid.uuid4().hex[:12]}"
    columns = T.StructType([T.StructField(f.name, T.StringType() if f.name in partitions else f.dataType) for f in schema.fields])
    spark.sql(f"CREATE TABLE {view} ({schemas.ddl(columns)}) USING parquet PARTITIONED BY ({', '.join(f'`{p}`' for p in partitions)}) LOCATION '{path}'")
    try:
        spark.catalog.recoverPartitions(view)
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields if f.name not in partitions)
        for values in emptied:
            spec = ", ".join(f"`{p}` = {'NULL' if v is None else repr(v)}" for p, v in zip(partitions, values, strict=True))
            spark.sql(f"INSERT OVERWRITE {view} PARTITION ({spec}) SELECT {nothing} WHERE FALSE")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {view}")
