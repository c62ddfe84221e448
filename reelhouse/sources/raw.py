"""Raw dump reader.

Dumps land either as gzip tab-separated text (header line, ``\\N`` for NULL, no
quoting) or as Parquet tables with the same columns.  Either way the columns go by
position into the fixed all-string schema; header names are never trusted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.schemas import RAW_SCHEMAS

TSV_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "nullValue": "\\N",
    # No quoting: a value that starts with an unbalanced '"' keeps it and does not
    # swallow the following fields.
    "quote": "",
    "escape": "",
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_tsv(spark: SparkSession, path: str, schema: T.StructType, quote: str = "") -> DataFrame:
    """Read gzip (or plain) TSV with a header into ``schema``; directories and globs work.

    Quoting is off by default, so text is read as is.  ``quote='"'`` reads quoted
    fields the CSV way instead (a field starting with an unbalanced quote then runs
    on into the following fields).  Gzip is not splittable, so each file is one
    task: land large dumps as many files.
    """
    options = dict(TSV_OPTIONS, quote=quote)
    return spark.read.schema(schema).options(**options).csv(path)


def read_tsv_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every line of a TSV dump, with ``field_count`` and, where that is wrong, ``damaged_line``.

    A line with too few or too many fields gives NULL in all columns of ``schema`` and its
    text in ``damaged_line``, which is NULL otherwise.  Lines are parsed once and kept in the
    checkpoint folder, since Spark counts fields only while it reads all columns.
    """
    full = T.StructType([*schema.fields, T.StructField("damaged_line", T.StringType())])
    lines = spark.read.schema(full).options(**TSV_OPTIONS, columnNameOfCorruptRecord="damaged_line").csv(path).checkpoint()
    damaged = F.col("damaged_line").isNotNull()
    fields = F.when(damaged, F.size(F.split("damaged_line", TSV_OPTIONS["sep"], -1))).otherwise(len(schema.fields))
    return lines.select(*(F.when(~damaged, F.col(f.name)).alias(f.name) for f in schema.fields), fields.alias("field_count"), "damaged_line")


def set_damaged_aside(lines: DataFrame, quarantine: str) -> DataFrame:
    """The good rows of ``read_tsv_lines``; damaged lines are added to ``quarantine`` with their text."""
    lines.where("damaged_line is not null").select("field_count", "damaged_line").write.mode("append").parquet(quarantine)
    return lines.where("damaged_line is null").drop("field_count", "damaged_line")


def read_parquet_by_position(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet dump and name its columns by position after ``schema``."""
    df = spark.read.parquet(path)
    if len(df.columns) < len(schema.fields):
        raise ValueError(f"{path}: expected {len(schema.fields)} columns, found {len(df.columns)}")
    return df.select(
        *[F.col(f"`{src}`").cast(f.dataType).alias(f.name) for src, f in zip(df.columns, schema.fields)]
    )


def dump_path(raw_dir: str, name: str, fmt: str = "parquet") -> str:
    suffix = {"parquet": ".parquet", "tsv": ".tsv.gz"}[fmt]
    return f"{raw_dir.rstrip('/')}/{name}{suffix}"


def read_dump(spark: SparkSession, raw_dir: str, name: str, fmt: str = "parquet", quarantine: str | None = None) -> DataFrame:
    """One raw dump by table name (``title_basics``, ``title_ratings``, ...).

    With a ``quarantine`` folder, damaged lines of a TSV dump go there; without one, missing
    fields are NULL and further ones are cut.
    """
    schema = RAW_SCHEMAS[name]
    path = dump_path(raw_dir, name, fmt)
    if fmt == "tsv" and quarantine:
        return set_damaged_aside(read_tsv_lines(spark, path, schema), f"{quarantine.rstrip('/')}/{name}")
    if fmt == "tsv":
        return read_tsv(spark, path, schema)
    return read_parquet_by_position(spark, path, schema)
