"""Cemetery records analytics on Apache Spark.

Every job is a DataFrame-in, DataFrame-out function built from Spark's own SQL
functions, so Catalyst can push filters into the Parquet scans, prune columns and
pick join strategies.  Modules:

* ``sources``   - table loading, raw-line parsing (CSV registers, CAD exports,
                  GNSS feeds, OCR replies, image files) and sinks.
* ``functions`` - column expressions: distances, grids, names, ids, dates.
* ``operators`` - reusable distributed building blocks: grid-cell proximity
                  joins, polygon tests, graph walks, chunked ordered scans,
                  fuzzy-match candidate generation, upserts.
* ``plans``     - the queries a records team runs, one function per query.
* ``streaming`` - Structured Streaming versions of the time-driven jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
