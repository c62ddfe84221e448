"""The Parquet lake: partitioned writes that replace only the partitions they hold.

Writes use Spark's dynamic partition overwrite as a per-write option: tasks write
into a hidden staging folder and the commit replaces only the partitions present in
the new data, one after another.  A run stopped before its commit leaves only hidden
staging files, which readers ignore.  A rerun replaces every partition it writes;
partitions of earlier runs with other input stay.  Rows that come from the table itself
can't be made again, so they go through ``rewrite``.  Before the write, ``rebalance`` lets adaptive
execution split a skewed partition value over several tasks instead of one.

Reads always give an explicit schema, so partition columns come back with their
lake types (an all-NULL ``decade`` stays an int) and NULL partition values, stored
as the default partition folder, read back as NULL.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse import schemas


@contextmanager
def small_reads(spark: SparkSession, size: str = "32m") -> Iterator[None]:
    """Lets each task read at most ``size`` of files, for writes that sort rows in the tasks that read them."""
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_partitioned(
    df: DataFrame,
    path: str,
    partitions: Sequence[str],
    mode: str = "overwrite",
    replace_partitions: bool = True,
    max_records_per_file: int = 5_000_000,
    counter: Observation | None = None,
    file_column: str | None = None,
    sort_key: Sequence[str] | None = None,
    together: bool = False,
) -> None:
    """Write ``df`` as Snappy Parquet partitioned by ``partitions``.

    With ``replace_partitions`` an overwrite replaces only partitions present in
    ``df``; otherwise it replaces the whole table.  ``counter`` observes ``rows``, after
    the shuffle, whose tasks may run twice.  With ``file_column``, which isn't stored,
    rows of a partition that have the same value there go to one file.  With ``sort_key`` every
    file has a range of it, in order.  ``together`` says that ``df`` comes from files of one
    partition each, so that its rows needn't move.
    """
    if file_column:
        dealt = df.repartition(*partitions, file_column).drop(file_column)
    elif sort_key:
        dealt = sort_for_write(df, partitions, sort_key)
    else:
        dealt = df if together else df.hint("rebalance", *partitions)
    if counter:
        dealt = dealt.observe(counter, F.count(F.lit(1)).alias("rows"))
    with small_reads(df.sparkSession) if together else nullcontext():
        (
            dealt.write.mode(mode)
            .option("partitionOverwriteMode", "dynamic" if replace_partitions else "static")
            .option("compression", "snappy")
            .option("maxRecordsPerFile", max_records_per_file)
            .partitionBy(*partitions)
            .parquet(path)
        )


def write_counted(df: DataFrame, path: str, partitions: Sequence[str], **kwargs) -> int:
    """``write_partitioned`` that also returns the number of rows written, counted
    during the write itself rather than by a second pass."""
    obs = Observation()
    write_partitioned(df, path, partitions, counter=obs, **kwargs)
    return int(obs.get["rows"])


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a lake table with an explicit schema, columns selected by name."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def in_partitions(rows: DataFrame, partitions: Sequence[str], stored: Mapping[str, Column] | None = None) -> Column:
    """A condition that selects the partitions of ``rows`` before any file is read.

    The partitions' values, never more than a table has folders, pass through the driver.
    ``stored`` says how a value follows from the table's partition columns, where they differ.
    """
    found = rows.select(*partitions).distinct().collect()
    value = lambda name: (stored or {}).get(name, F.col(name))
    one = lambda row: reduce(Column.__and__, (value(p).eqNullSafe(F.lit(v)) for p, v in zip(partitions, row, strict=True)))
    return reduce(Column.__or__, map(one, found), F.lit(False))


def with_empty_types(titles: DataFrame) -> DataFrame:
    """Serving titles with ``''`` for an unknown type again.

    Conformed titles have no NULL type, but an empty partition value is stored, and read
    back, as NULL.  Filters on the type still select partitions.
    """
    return titles.withColumn("title_type", F.coalesce("title_type", F.lit("")))


def read_titles(spark: SparkSession, lake_dir: str) -> DataFrame:
    return read_table(spark, f"{lake_dir.rstrip('/')}/titles", schemas.LAKE_TITLES)


def read_episodes(spark: SparkSession, lake_dir: str) -> DataFrame:
    return read_table(spark, f"{lake_dir.rstrip('/')}/episodes", schemas.LAKE_EPISODES)


def write_titles(df: DataFrame, lake_dir: str, **kwargs) -> int:
    return write_counted(df, f"{lake_dir.rstrip('/')}/titles", schemas.TITLES_PARTITIONS, **kwargs)


def write_episodes(df: DataFrame, lake_dir: str, **kwargs) -> int:
    return write_counted(df, f"{lake_dir.rstrip('/')}/episodes", schemas.EPISODES_PARTITIONS, **kwargs)


def sort_for_write(df: DataFrame, partitions: Sequence[str], sort_key: Sequence[str]) -> DataFrame:
    """Range-partition on (partitions, sort key) and sort each task's rows.

    Every task then writes files whose rows are in sort-key order, and a large
    partition value is spread over several tasks by the range bounds instead of
    landing whole in one.
    """
    keys = [*partitions, *sort_key]
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def write_sorted(
    df: DataFrame,
    path: str,
    partitions: Sequence[str],
    sort_key: Sequence[str],
    mode: str = "overwrite",
    max_records_per_file: int = 5_000_000,
    block_rows: int | None = None,
) -> None:
    """Partitioned Parquet with rows in sort-key order inside every file.

    ``block_rows`` bounds the row groups, which filters can skip; their bytes don't count then.
    """
    bounds = {"parquet.block.row.count.limit": block_rows, "parquet.block.size": 1 << 30} if block_rows else {}
    (
        sort_for_write(df, partitions, sort_key)
        .write.mode(mode)
        .options(**bounds)
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(*partitions)
        .parquet(path)
    )


def file_layout(spark: SparkSession, path: str, schema: T.StructType, partitions: Sequence[str],
                sort_key: str) -> DataFrame:
    """Per stored partition: rows, files, and whether every file is in ``sort_key`` order.

    Uses the Parquet row index of each row within its file; the order check is a
    window per file, and files are bounded in size by the writer.
    """
    from pyspark.sql import Window

    rows = spark.read.schema(schema).parquet(path).select(
        *partitions, sort_key, F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.row_index").alias("__row"),
    )
    w = Window.partitionBy("__file").orderBy("__row")
    flagged = rows.withColumn("__prev", F.lag(sort_key).over(w)).select(
        *partitions, "__file", F.coalesce(F.col("__prev") <= F.col(sort_key), F.lit(True)).alias("__ok")
    )
    return flagged.groupBy(*partitions).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(F.col("__ok").cast("int")).cast("boolean").alias("all_sorted"),
        F.count_distinct("__file").cast("int").alias("files"),
    )


def write_side_table(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write rows set aside by a job (quarantines, late rows) as a Parquet table."""
    df.write.mode(mode).option("compression", "snappy").parquet(path)


def read_side_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.names)
