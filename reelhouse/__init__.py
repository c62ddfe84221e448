"""Film and television catalogue analytics on Spark.

Raw title, rating and episode dumps are cleaned and joined into a partitioned
Parquet lake, conformed into typed serving tables with a genre/decade rollup, and
queried for rankings, trends and buckets.  Rating snapshots and basics change
records are merged in batch or as streams.  Everything runs as DataFrame / Spark
SQL plans; see the sub-packages:

* ``functions``  - Column -> Column helpers (lenient parsing, rounding, text keys)
* ``operators``  - schema-agnostic DataFrame steps (dedup, top-n, conform, sketches)
* ``sources``    - raw dumps, the lake, the serving catalog and JDBC export
* ``plans``      - table builders, analytics, feed and revision jobs, batch jobs
* ``streaming``  - Structured Streaming versions of the feed and revision jobs
"""

__version__ = "0.1.0"
