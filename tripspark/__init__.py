"""tripspark: load monthly taxi trip files into partitioned tables and answer questions on them.

The package is plain functions over Spark DataFrames:

* ``sources``   - reading the trip tables, the zone lookup, raw CSV text and monthly files
* ``functions`` - column expressions shared by many queries (months, money, bands, CSV fields)
* ``operators`` - reusable relational building blocks (arg-max, top-k per group, scalar lookup,
                  exact percentiles, graph iterations)
* ``plans``     - the analytical queries, each a function of DataFrames plus a ``*_query``
                  wrapper taking ``(spark, folder)``
* ``loads``     - full refresh, single month, range backfill and export jobs
* ``streaming`` - incremental catch-up and streaming aggregates
"""

__all__ = ["functions", "loads", "operators", "plans", "sources", "streaming"]
