"""Structured Streaming jobs over the rating feed and the basics change records.

Sources are Parquet file streams (a folder of landed shards, or a glob naming one
file); every job saves its progress in a checkpoint folder and resumes from it
after a stop.  Sinks are exactly-once:

* file sinks (ingest, dedup) commit each micro-batch through the sink's own log;
* ``foreachBatch`` sinks write each micro-batch to a folder named after its batch
  id with overwrite, so a replayed batch replaces its own output and nothing else.

The newest snapshot per title is a streaming aggregation of ``max(struct(...))`` in
Spark's state store.  The genre rollup logs each title's newest snapshot instead, which
also tells what the title added before, so each batch only updates the groups of titles
whose newest rating changed.  Distinct-row ingest uses the sink table as its state, and
daily counts log per-batch partial counts; neither drops a row for arriving late.
Results are read back as views.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse import schemas
from reelhouse.functions.parsing import lenient_float, lenient_int
from reelhouse.operators.dedup import keep_one_per_key
from reelhouse.operators.joins import split_by_match
from reelhouse.plans.feed import LATEST_FEED_CTE
from reelhouse.plans.batch import refresh_partitions
from reelhouse.plans.tables import TITLES_CTES, sql_float, sql_int, type_basics, valid_basics, with_ctes
from reelhouse.sources.lake import in_partitions, read_table, write_partitioned
from reelhouse.sources.storage import path_exists

FEED_COLUMNS = schemas.RATING_FEED.names
DAY_MICROS = 24 * 3600 * 1_000_000
SNAPSHOT = ["dumped_at", "loaded_at", "averageRating", "numVotes"]


def single_file_glob(path: str) -> str:
    """A glob that matches exactly one file (file stream sources need a folder or glob)."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landed files; a micro-batch takes all that are new, unless a limit is given."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _delay_micros() -> Column:
    return F.expr("timestampdiff(MICROSECOND, dumped_at, loaded_at)")


def run_available(writer, checkpoint: str) -> None:
    """Run a stream over everything available now, in as many batches as the source
    limits allow, then stop; progress is saved in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_folders(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def _read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    if not path_exists(spark, path):  # no batch has been written yet
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


# -- exact-repeat removal and lake ingest ---------------------------------------
#
# The sink table is its own dedup state: each micro-batch drops rows already
# stored, matching on all raw columns within the dump dates the batch touches (the
# join includes the partition column, so only those partitions are read).  No row
# is dropped for arriving out of order, state never grows outside the table, and a
# replayed batch finds its rows already stored and writes nothing.

FEED_STORE = T.StructType(
    list(schemas.RATING_FEED.fields)
    + [
        T.StructField("average_rating", T.FloatType()),
        T.StructField("num_votes", T.IntegerType()),
        T.StructField("dump_date", T.DateType()),
    ]
)


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    return spark.read.schema(FEED_STORE).parquet(path)


def _append_new_rows(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.distinct().select(
            *FEED_COLUMNS,
            lenient_float("averageRating").alias("average_rating"),
            lenient_int("numVotes").alias("num_votes"),
            F.to_date("dumped_at").alias("dump_date"),
        )
        rows.persist(StorageLevel.MEMORY_AND_DISK)
        fresh, stored = rows, _stored(batch.sparkSession, path)
        if stored is not None:
            keys = ["dump_date", *FEED_COLUMNS]
            old = stored.where(in_partitions(rows, ["dump_date"])).select(*[F.col(c).alias(f"__s_{c}") for c in keys])
            cond = [F.col(c).eqNullSafe(F.col(f"__s_{c}")) for c in keys]
            fresh = rows.join(old, cond, "left_anti")
        fresh.write.mode("append").partitionBy("dump_date").parquet(path)
        rows.unpersist()

    return write


def store_distinct_feed(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Append every distinct raw feed row once, raw and typed, partitioned by dump date."""
    run_available(stream.writeStream.foreachBatch(_append_new_rows(path)), checkpoint)


def ingest_feed_to_lake(stream: DataFrame, lake_path: str, checkpoint: str) -> None:
    """Append each distinct feed row once, typed, to a lake table partitioned by dump date."""
    store_distinct_feed(stream, lake_path, checkpoint)


FEED_LAKE = T.StructType(
    [
        T.StructField("tconst", T.StringType()),
        T.StructField("average_rating", T.FloatType()),
        T.StructField("num_votes", T.IntegerType()),
        T.StructField("dumped_at", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("dump_date", T.DateType()),
    ]
)


def typed_feed(rows: DataFrame) -> DataFrame:
    return rows.select(
        "tconst",
        lenient_float("averageRating").alias("average_rating"),
        lenient_int("numVotes").alias("num_votes"),
        "dumped_at",
        "loaded_at",
        "source_file",
        F.to_date("dumped_at").alias("dump_date"),
    )


def read_feed_lake(spark: SparkSession, lake_path: str) -> DataFrame:
    """The ingested table in its typed columns."""
    return spark.read.schema(FEED_STORE).parquet(lake_path).select(*FEED_LAKE.names)


def dedup_feed(stream: DataFrame, out_path: str, checkpoint: str) -> None:
    """Pass every distinct raw feed row on once, unchanged."""
    store_distinct_feed(stream, out_path, checkpoint)


def read_deduped(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.schema(FEED_STORE).parquet(out_path).select(*FEED_COLUMNS)


# -- newest rating per title -----------------------------------------------------

NEWEST = T.StructType(
    [
        T.StructField("tconst", T.StringType()),
        T.StructField(
            "s",
            T.StructType([T.StructField(c, schemas.RATING_FEED[c].dataType) for c in SNAPSHOT]),
        ),
    ]
)


def track_latest_ratings(stream: DataFrame, log_path: str, checkpoint: str) -> None:
    """Keep the newest snapshot per title in state; log each batch's changed titles.

    ``max`` over (dumped_at, loaded_at, ...) is order-free, so late rows and
    re-delivered repeats never replace a newer snapshot, and the result does not
    depend on how the feed is cut into batches.
    """
    newest = stream.groupBy("tconst").agg(F.max(F.struct(*SNAPSHOT)).alias("s"))
    writer = newest.writeStream.outputMode("update").foreachBatch(_batch_folders(log_path))
    run_available(writer, checkpoint)


def latest_ratings_view(spark: SparkSession, log_path: str) -> DataFrame:
    """The current newest rating of every title, from the changelog."""
    log = _read_log(spark, log_path, NEWEST)
    newest = log.groupBy("tconst").agg(F.max("s").alias("s"))
    return newest.select(
        "tconst",
        lenient_float("s.averageRating").alias("average_rating"),
        lenient_int("s.numVotes").alias("num_votes"),
        F.col("s.dumped_at").alias("dumped_at"),
        F.col("s.loaded_at").alias("loaded_at"),
    )


# -- daily counts -----------------------------------------------------------------

DAILY = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("tconst", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("late", T.LongType()),
    ]
)


def track_daily_counts(stream: DataFrame, log_path: str, checkpoint: str) -> None:
    """Per micro-batch, rows and late rows per (dump day, title), logged by batch id.

    Counts are partial per batch and summed in the view, so a row counts in its dump
    day however late it lands, and no state is kept outside the log.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(F.to_date("dumped_at").alias("day"), "tconst").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(_delay_micros() > DAY_MICROS, F.lit(1))).alias("late"),
        )
        counts.write.mode("overwrite").parquet(f"{log_path}/batch_id={batch_id}")

    run_available(stream.writeStream.foreachBatch(write), checkpoint)


def daily_counts_view(spark: SparkSession, log_path: str) -> DataFrame:
    log = _read_log(spark, log_path, DAILY)
    per_title = log.groupBy("day", "tconst").agg(F.sum("rows").alias("rows"), F.sum("late").alias("late"))
    return per_title.groupBy("day").agg(
        F.sum("rows").cast("long").alias("snapshot_rows"),
        F.count(F.lit(1)).alias("distinct_titles"),
        F.sum("late").cast("long").alias("late_rows"),
    ).select(
        F.col("day").cast("timestamp_ntz").alias("window_start"), "snapshot_rows", "distinct_titles", "late_rows"
    )


# -- basics revisions ---------------------------------------------------------------

def upsert_revisions(stream: DataFrame, raw_basics: DataFrame, titles_path: str, checkpoint: str) -> None:
    """Apply streamed change records to a clean titles table, as upserts and deletes.

    The table (partitioned by type and decade) starts as the clean titles of
    ``raw_basics``.  State keeps each id's last change, deletes included, so a stale
    change landing late cannot bring back or overwrite a newer one.  Each batch
    applies its changed ids: their old rows leave, their revised rows (cleaned)
    enter, and only partitions whose rows change are rewritten.
    """
    spark = stream.sparkSession
    if not path_exists(spark, f"{titles_path}/_SUCCESS"):  # a stop during the first write leaves none
        write_partitioned(type_basics(keep_one_per_key(valid_basics(raw_basics), ["tconst"])), titles_path,
                          schemas.TITLES_PARTITIONS, replace_partitions=False)
    order = ["dumped_at", "change", *schemas.RAW_BASICS.names[1:]]
    last = stream.groupBy("tconst").agg(F.max(F.struct(*order)).alias("s"))

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        changes = batch.select("tconst", "s.*").persist(StorageLevel.MEMORY_AND_DISK)
        table = read_table(spark, titles_path, schemas.CLEAN_TITLES)
        revised = type_basics(valid_basics(changes.where(F.col("change") != "delete").select(
            *schemas.RAW_BASICS.names)))
        places = list(schemas.TITLES_PARTITIONS)
        left = table.select("tconst", *places).join(changes.select("tconst"), "tconst", "left_semi").select(places)
        touched = in_partitions(left.union(revised.select(places)), places)
        known, others = split_by_match(table.where(touched), changes, "tconst")
        after = known.join(changes.select("tconst"), "tconst", "left_anti").unionByName(revised)
        refresh_partitions(spark, titles_path, schemas.CLEAN_TITLES, schemas.TITLES_PARTITIONS, after,
                           candidates=changes.select("tconst"), within=touched, unmoved=others)
        changes.unpersist()

    run_available(last.writeStream.outputMode("update").foreachBatch(apply_batch), checkpoint)


def read_upserted_titles(spark: SparkSession, titles_path: str) -> DataFrame:
    return read_table(spark, titles_path, schemas.CLEAN_TITLES)


# -- genre / decade rollup kept current -------------------------------------------

#: So many batches lie between two folders of the snapshot log that repeat all earlier ones.
FOLD_EVERY = 16
ROLLUP_SUMS = T.StructType(
    [
        T.StructField("genre", T.StringType()),
        T.StructField("decade", T.IntegerType()),
        T.StructField("n", T.LongType()),
        T.StructField("finite_sum", T.DoubleType()),
        T.StructField("nan", T.LongType()),
        T.StructField("pos_inf", T.LongType()),
        T.StructField("neg_inf", T.LongType()),
        T.StructField("votes", T.LongType()),
    ]
)


def _newest_before(spark: SparkSession, log_path: str, batch_id: int) -> DataFrame:
    """The newest snapshot of every title in the batches before ``batch_id``."""
    first = max(batch_id - 1, 0) // FOLD_EVERY * FOLD_EVERY
    folders = [f"{log_path}/batch_id={k}" for k in range(first, batch_id)]
    log = spark.read.schema(NEWEST).parquet(*folders) if folders else spark.createDataFrame([], NEWEST)
    return log.groupBy("tconst").agg(F.max("s").alias("s"))


def newer_snapshots(batch: DataFrame, log_path: str, batch_id: int) -> DataFrame:
    """(tconst, old, new) for titles whose newest snapshot changes with this batch; logs the batch.

    ``old`` is null for a title that earlier batches didn't have.  Every ``FOLD_EVERY``th
    folder of the log holds all titles, so that no batch reads more than the last few.
    """
    spark = batch.sparkSession
    newest = batch.groupBy("tconst").agg(F.max(F.struct(*SNAPSHOT)).alias("s"))
    earlier = _newest_before(spark, log_path, batch_id)
    if batch_id and batch_id % FOLD_EVERY == 0:
        newest = newest.unionByName(earlier).groupBy("tconst").agg(F.max("s").alias("s"))
    folder = f"{log_path}/batch_id={batch_id}"
    newest.write.mode("overwrite").parquet(folder)
    new = spark.read.schema(NEWEST).parquet(folder).withColumnRenamed("s", "new")
    if not batch_id:
        return new.select("tconst", F.lit(None).cast(NEWEST["s"].dataType).alias("old"), "new")
    both = new.join(earlier.withColumnRenamed("s", "old"), "tconst", "left")
    return both.where(F.col("old").isNull() | (F.col("new") > F.col("old"))).select("tconst", "old", "new")


def rollup_sums(contrib: DataFrame) -> DataFrame:
    """Signed per-(genre, decade) sums of contributions (sign, rating, votes, genres, decade)."""
    r = F.col("rating").cast("double")
    finite = ~F.isnan(r) & (F.abs(r) != F.lit(float("inf")))
    sign = F.col("sign")
    return (
        contrib.select(F.explode("genres").alias("genre"), F.coalesce("decade", F.lit(0)).alias("decade"),
                       "sign", "rating", "votes")
        .groupBy("genre", "decade")
        .agg(
            F.sum(sign).cast("long").alias("n"),
            F.coalesce(F.sum(F.when(finite, sign * r)), F.lit(0.0)).alias("finite_sum"),
            F.sum(F.when(F.isnan(r), sign).otherwise(0)).cast("long").alias("nan"),
            F.sum(F.when(r == float("inf"), sign).otherwise(0)).cast("long").alias("pos_inf"),
            F.sum(F.when(r == float("-inf"), sign).otherwise(0)).cast("long").alias("neg_inf"),
            F.coalesce(F.sum(sign * F.col("votes")), F.lit(0)).cast("long").alias("votes"),
        )
    )


def base_rollup(titles: DataFrame) -> DataFrame:
    """Rollup sums of the titles table before any feed rating is applied."""
    rated = titles.where(F.col("has_rating")).select(
        F.lit(1).alias("sign"), F.col("average_rating").alias("rating"),
        F.col("num_votes").alias("votes"), "genres", "decade",
    )
    return rollup_sums(rated)


def _add_sums(prev: DataFrame, delta: DataFrame) -> DataFrame:
    keys = ["genre", "decade"]
    measures = [f.name for f in ROLLUP_SUMS.fields if f.name not in keys]
    d = delta.select(*keys, *[F.col(m).alias(f"__d_{m}") for m in measures])
    joined = prev.join(d, keys, "full_outer")
    return joined.select(
        *keys, *[(F.coalesce(m, F.lit(0)) + F.coalesce(f"__d_{m}", F.lit(0))).alias(m) for m in measures]
    ).where(F.col("n") > 0)


def track_genre_stats(
    stream: DataFrame, titles: DataFrame, rollup_path: str, checkpoint: str
) -> None:
    """Keep the genre/decade rollup of ``titles`` current as newer feed ratings stream in.

    A log beside the rollup holds each title's newest feed snapshot.  Only titles whose
    newest snapshot changes with a batch are looked up in ``titles``; their old and new
    contributions are subtracted and added per (genre element, decade), and the small
    rollup is rewritten as version ``batch_id``.  Feed ids with no title change nothing.
    """
    spark = stream.sparkSession
    base_path = f"{rollup_path}/base"
    base_rollup(titles).write.mode("overwrite").parquet(base_path)
    shown = titles.select("tconst", "genres", "decade", "average_rating", "num_votes")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        joined = newer_snapshots(batch, f"{rollup_path}/newest", batch_id).join(shown, "tconst")
        first = F.col("old").isNull()
        old_rating = F.when(first, F.col("average_rating")).otherwise(lenient_float("old.averageRating"))
        old_votes = F.when(first, F.col("num_votes")).otherwise(lenient_int("old.numVotes"))
        side = lambda sign, rating, votes: F.struct(F.lit(sign).alias("sign"), rating.alias("rating"), votes.alias("votes"), "genres", "decade")
        sides = F.array(side(-1, old_rating, old_votes), side(1, lenient_float("new.averageRating"), lenient_int("new.numVotes")))
        delta = rollup_sums(joined.select(F.inline(sides)).where(F.col("rating").isNotNull()))
        prev_path = base_path if batch_id == 0 else f"{rollup_path}/versions/v={batch_id - 1}"
        prev = spark.read.schema(ROLLUP_SUMS).parquet(prev_path)
        _add_sums(prev, delta).write.mode("overwrite").parquet(f"{rollup_path}/versions/v={batch_id}")

    run_available(stream.writeStream.foreachBatch(apply_batch), checkpoint)


def genre_stats_view(spark: SparkSession, rollup_path: str) -> DataFrame:
    """The rollup after the newest batch, as genre, decade, count, Float32 mean, votes."""
    versions = spark.read.schema(T.StructType(list(ROLLUP_SUMS.fields) + [T.StructField("v", T.LongType())]))
    latest = None
    if path_exists(spark, f"{rollup_path}/versions"):
        latest = versions.parquet(f"{rollup_path}/versions").agg(F.max("v")).first()[0]
    sums = (
        spark.read.schema(ROLLUP_SUMS).parquet(f"{rollup_path}/base")
        if latest is None
        else spark.read.schema(ROLLUP_SUMS).parquet(f"{rollup_path}/versions/v={latest}")
    )
    nan = F.lit(float("nan"))
    mean = (
        F.when((F.col("nan") > 0) | ((F.col("pos_inf") > 0) & (F.col("neg_inf") > 0)), nan)
        .when(F.col("pos_inf") > 0, F.lit(float("inf")))
        .when(F.col("neg_inf") > 0, F.lit(float("-inf")))
        .otherwise(F.col("finite_sum") / F.col("n"))
    )
    return sums.select(
        "genre", "decade", F.col("n").alias("title_count"), mean.cast("float").alias("avg_rating"),
        F.col("votes").alias("total_votes"),
    )



# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB) for the final state of each stream.


FEED_INGEST_SQL = f"""
SELECT tconst, {sql_float('averageRating')} AS average_rating, {sql_int('numVotes')} AS num_votes,
       dumped_at, loaded_at, source_file, CAST(dumped_at AS DATE) AS dump_date
FROM (SELECT DISTINCT * FROM rating_feed)"""

STREAM_FEED_DEDUP_SQL = "SELECT DISTINCT * FROM rating_feed"

STREAM_DAILY_FEED_COUNTS_SQL = """
SELECT CAST(CAST(dumped_at AS DATE) AS TIMESTAMP) AS window_start, count(*) AS snapshot_rows,
       count(DISTINCT tconst) AS distinct_titles,
       count(*) FILTER (WHERE date_diff('microsecond', dumped_at, loaded_at) > 86400000000) AS late_rows
FROM rating_feed GROUP BY 1"""

STREAM_GENRE_DECADE_STATS_SQL = with_ctes(TITLES_CTES + [LATEST_FEED_CTE, """merged AS (
  SELECT t.genres, t.decade,
         CASE WHEN f.tconst IS NULL THEN t.average_rating ELSE f.average_rating END AS average_rating,
         CASE WHEN f.tconst IS NULL THEN t.num_votes ELSE f.num_votes END AS num_votes
  FROM build_titles t LEFT JOIN latest_feed f USING (tconst))"""], """
SELECT genre, coalesce(decade, 0) AS decade, count(*) AS title_count,
       CAST(avg(CAST(average_rating AS DOUBLE)) AS FLOAT) AS avg_rating,
       CAST(coalesce(sum(num_votes), 0) AS BIGINT) AS total_votes
FROM (SELECT unnest(genres) AS genre, decade, average_rating, num_votes FROM merged WHERE average_rating IS NOT NULL)
GROUP BY genre, coalesce(decade, 0)""")
