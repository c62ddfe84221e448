"""Fixed schemas of the three layers: raw dumps, lake tables and serving tables.

Raw dumps are read with fixed all-string schemas (header names are never trusted;
columns go by position).  Lake tables keep NULL for unknown values; serving tables
use the unsigned-style value rules of the serving layer, where an unknown decade,
season or episode is 0 and flags are 0/1.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


# Raw dump columns, in file order.
RAW_BASICS = _strings(
    "tconst", "titleType", "primaryTitle", "originalTitle", "isAdult",
    "startYear", "endYear", "runtimeMinutes", "genres",
)
RAW_RATINGS = _strings("tconst", "averageRating", "numVotes")
RAW_EPISODES = _strings("tconst", "parentTconst", "seasonNumber", "episodeNumber")

# Later rating snapshots and basics change records, as landed.
RATING_FEED = T.StructType(
    [
        T.StructField("tconst", T.StringType()),
        T.StructField("averageRating", T.StringType()),
        T.StructField("numVotes", T.StringType()),
        T.StructField("dumped_at", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
    ]
)
BASICS_REVISIONS = T.StructType(
    list(RAW_BASICS.fields)
    + [
        T.StructField("change", T.StringType()),
        T.StructField("dumped_at", T.TimestampNTZType()),
    ]
)

RAW_SCHEMAS = {
    "title_basics": RAW_BASICS,
    "title_ratings": RAW_RATINGS,
    "title_episode": RAW_EPISODES,
    "rating_feed": RATING_FEED,
    "basics_revisions": BASICS_REVISIONS,
}

GENRES = T.ArrayType(T.StringType())

CLEAN_TITLES = T.StructType(
    [
        T.StructField("tconst", T.StringType()),
        T.StructField("title_type", T.StringType()),
        T.StructField("primary_title", T.StringType()),
        T.StructField("original_title", T.StringType()),
        T.StructField("is_adult", T.BooleanType()),
        T.StructField("start_year", T.IntegerType()),
        T.StructField("end_year", T.IntegerType()),
        T.StructField("runtime_minutes", T.IntegerType()),
        T.StructField("genres", GENRES),
        T.StructField("decade", T.IntegerType()),
    ]
)
CLEAN_RATINGS = T.StructType(
    [
        T.StructField("tconst", T.StringType()),
        T.StructField("average_rating", T.FloatType()),
        T.StructField("num_votes", T.IntegerType()),
    ]
)
CLEAN_EPISODES = T.StructType(
    [
        T.StructField("episode_tconst", T.StringType()),
        T.StructField("parent_tconst", T.StringType()),
        T.StructField("season_number", T.IntegerType()),
        T.StructField("episode_number", T.IntegerType()),
    ]
)

LAKE_TITLES = T.StructType(
    list(CLEAN_TITLES.fields)
    + [
        T.StructField("average_rating", T.FloatType()),
        T.StructField("num_votes", T.IntegerType()),
        T.StructField("has_rating", T.BooleanType()),
    ]
)
LAKE_EPISODES = T.StructType(
    [
        T.StructField("episode_tconst", T.StringType()),
        T.StructField("parent_tconst", T.StringType()),
        T.StructField("episode_title", T.StringType()),
        T.StructField("series_title", T.StringType()),
        T.StructField("season_number", T.IntegerType()),
        T.StructField("episode_number", T.IntegerType()),
        T.StructField("series_start_year", T.IntegerType()),
        T.StructField("decade", T.IntegerType()),
        T.StructField("average_rating", T.FloatType()),
        T.StructField("num_votes", T.IntegerType()),
    ]
)

SERVING_TITLES = T.StructType(
    [
        T.StructField("tconst", T.StringType()),
        T.StructField("title_type", T.StringType()),
        T.StructField("primary_title", T.StringType()),
        T.StructField("original_title", T.StringType()),
        T.StructField("is_adult", T.ByteType()),
        T.StructField("start_year", T.IntegerType()),
        T.StructField("end_year", T.IntegerType()),
        T.StructField("runtime_minutes", T.IntegerType()),
        T.StructField("genres", GENRES),
        T.StructField("decade", T.IntegerType()),
        T.StructField("average_rating", T.FloatType()),
        T.StructField("num_votes", T.IntegerType()),
        T.StructField("has_rating", T.ByteType()),
    ]
)
SERVING_EPISODES = LAKE_EPISODES
GENRE_DECADE_STATS = T.StructType(
    [
        T.StructField("genre", T.StringType()),
        T.StructField("decade", T.IntegerType()),
        T.StructField("title_count", T.LongType()),
        T.StructField("avg_rating", T.FloatType()),
        T.StructField("total_votes", T.LongType()),
    ]
)

# Physical layout of the lake and serving tables.
TITLES_PARTITIONS = ("title_type", "decade")
EPISODES_PARTITIONS = ("decade",)
TITLES_SORT_KEY = ("tconst",)
EPISODES_SORT_KEY = ("parent_tconst", "season_number", "episode_number")
GENRE_STATS_SORT_KEY = ("genre", "decade")

# Serving value ranges.  A 16-bit unsigned column holds 0..65535; a 32-bit
# unsigned column stored in an int holds 0..2147483647, so only its sign is checked.
UINT16 = (0, 65535)
UINT32 = (0, None)

TITLES_RANGES = {
    "start_year": UINT16,
    "end_year": UINT16,
    "runtime_minutes": UINT32,
    "decade": UINT16,
    "num_votes": UINT32,
}
EPISODES_RANGES = {
    "season_number": UINT32,
    "episode_number": UINT32,
    "series_start_year": UINT16,
    "decade": UINT16,
    "num_votes": UINT32,
}

# Serving defaults for columns that are NULL upstream but not nullable in serving.
TITLES_DEFAULTS = {"title_type": "", "original_title": "", "is_adult": 0, "decade": 0}
EPISODES_DEFAULTS = {"episode_tconst": "", "season_number": 0, "episode_number": 0, "decade": 0}

# Series kinds an episode's parent is expected to have.
SERIES_TYPES = ("tvSeries", "tvMiniSeries")


def ddl(schema: T.StructType) -> str:
    """Column list of a schema in Spark SQL DDL form."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
