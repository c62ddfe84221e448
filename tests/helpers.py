"""Comparison helpers: order-insensitive row multisets with float tolerance."""

from __future__ import annotations

import math
import os

import duckdb

RAW_TABLES = ["title_basics", "title_ratings", "title_episode", "rating_feed", "basics_revisions"]


def norm_value(v):
    if v is None:
        return ("0",)
    if isinstance(v, bool):
        return ("i", int(v))
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("f", round(v, 9))
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return ("l", tuple(norm_value(x) for x in v))
    if isinstance(v, int):
        return ("i", v)
    if type(v).__name__ == "Decimal":
        return ("f", round(float(v), 9))
    return ("s", str(v))


def multiset(rows) -> list:
    return sorted(tuple(norm_value(x) for x in r) for r in rows)


def duckdb_rows(raw_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        path = os.path.join(raw_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    return rows, [d[0] for d in con.description]


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def counting(df):
    """``df`` and an accumulator of how many of its rows were made, repeated work included."""
    made = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            made.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema), made
