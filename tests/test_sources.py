"""Raw TSV dumps and the JDBC sink."""

from __future__ import annotations

import gzip
import math
import os

import numpy as np
from pyspark.sql import types as T

from reelhouse import schemas
from reelhouse.sources import raw
from reelhouse.sources.raw import read_dump, read_tsv


def test_tsv_reads_text_as_is(spark, scratch):
    # Made-up dump lines for the test, with the awkward shapes real dumps carry.
    lines = [
        "tconst\ttitleType\tprimaryTitle\toriginalTitle\tisAdult\tstartYear\tendYear\truntimeMinutes\tgenres",
        'tt1\tmovie\t"Unbalanced start\tO\t0\t1994\t\\N\t90\tDrama',
        'tt2\tmovie\t"Quoted"\t  spaced  \t0\t\\N\t\\N\t\\N\t\\N',
        "tt3\tshort\t\tX\t1\t2001\t\\N\t 95 \tComedy,",
    ]
    folder = os.path.join(scratch, "raw")
    os.makedirs(folder)
    with gzip.open(os.path.join(folder, "title_basics.tsv.gz"), "wt", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    rows = {r.tconst: r for r in read_dump(spark, folder, "title_basics", fmt="tsv").collect()}
    assert rows["tt1"].primaryTitle == '"Unbalanced start' and rows["tt1"].originalTitle == "O"
    assert rows["tt1"].startYear == "1994" and rows["tt1"].endYear is None and rows["tt1"].genres == "Drama"
    assert rows["tt2"].primaryTitle == '"Quoted"' and rows["tt2"].originalTitle == "  spaced  "
    assert rows["tt3"].primaryTitle is None and rows["tt3"].runtimeMinutes == " 95 "
    assert len(rows) == 3


def test_tsv_short_and_long_rows(spark, scratch):
    path = os.path.join(scratch, "e.tsv")
    with open(path, "w") as f:
        f.write("a\tb\tc\td\ntt1\ttt0\ntt2\ttt0\t1\t2\t99\n")
    rows = sorted(read_tsv(spark, path, schemas.RAW_EPISODES).collect())
    assert rows[0].tconst == "tt1" and rows[0].seasonNumber is None
    assert rows[1].episodeNumber == "2"


def test_damaged_lines_are_set_aside_with_their_text(spark, scratch):
    """All lines are made up; some have too few or too many fields on purpose."""
    lines = ["id\tname\tyear", "1\t\"open\t1990", "2\tshort", "3\tlong\t2000\tx\t", "4\t\\N\t", " 5 \t a \t\\N", "6"]
    os.makedirs(f"{scratch}/dump")
    with open(f"{scratch}/dump/part.tsv", "w") as file:
        file.write("\n".join(lines) + "\n")
    schema = T.StructType([T.StructField(name, T.StringType()) for name in ("id", "name", "year")])
    read = raw.read_tsv_lines(spark, f"{scratch}/dump", schema)
    good = raw.set_damaged_aside(read, f"{scratch}/aside")
    assert [tuple(r) for r in good.collect()] == [("1", '"open', "1990"), ("4", None, None), (" 5 ", " a ", None)]
    aside = spark.read.parquet(f"{scratch}/aside").collect()
    assert sorted(map(tuple, aside)) == [(1, "6"), (2, "2\tshort"), (5, "3\tlong\t2000\tx\t")]
