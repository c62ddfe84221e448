"""Name search and duplicate-entry candidates on a normalized title key.

The key is NFKC, full case folding and collapsed white space (see
``functions.text``).  Search compares the key of each title with the key of the
query, computed once on the driver; candidates group on (key, type, start year).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import normal_form, normalize_text


def find_titles_by_name(lake_titles: DataFrame, query: str = "  episode #1.1 ") -> DataFrame:
    """Titles whose primary or original title has the query's normal form."""
    key = normalize_text(query) or ""
    cols = ["tconst", "title_type", "primary_title", "start_year", "average_rating"]
    if not key:
        return lake_titles.select(*cols).limit(0)
    # A cheap case-insensitive prefilter on the raw text would miss compatibility
    # forms, so every title is keyed; the UDF runs on Arrow batches.
    hit = (normal_form("primary_title") == F.lit(key)) | (normal_form("original_title") == F.lit(key))
    return lake_titles.where(F.coalesce(hit, F.lit(False))).select(*cols)


def same_name_titles(clean_titles: DataFrame) -> DataFrame:
    """Groups of two or more ids sharing normalized title, type and start year."""
    keyed = clean_titles.where(F.col("start_year").isNotNull()).select(
        normal_form("primary_title").alias("name_key"), "title_type", "start_year", "tconst"
    )
    # Count distinct ids per group first (partial aggregation), and collect ids only
    # for groups that qualify.
    ids = keyed.dropDuplicates(["name_key", "title_type", "start_year", "tconst"])
    groups = ids.groupBy("name_key", "title_type", "start_year").agg(
        F.count(F.lit(1)).alias("title_count"), F.array_sort(F.collect_list("tconst")).alias("tconsts")
    )
    return groups.where(F.col("title_count") >= 2)
