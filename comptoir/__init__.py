"""Batch and streaming retail analytics on Spark.

The library reads invoice exports, order headers and lines, a product
catalogue, a national address file, plain text files and a phone book, and
turns them into enriched tables, grouped and windowed sales totals,
validated identifiers, word counts and per-key exports.

Layout:

* ``comptoir.functions`` - Column -> Column building blocks (amounts,
  discounts, text, dates, validation, labels).
* ``comptoir.operators`` - DataFrame -> DataFrame operators (joins,
  skew-safe group totals, time buckets, de-duplication, ordering, arrays,
  tokens).
* ``comptoir.sources`` / ``comptoir.sinks`` - file, text and JDBC readers
  and writers.
* ``comptoir.plans`` - end-to-end jobs; each public ``name(spark, folder)``
  reads the tables of one folder and returns the job's result.
* ``comptoir.streaming`` - the same jobs as Structured Streaming queries
  that resume from a checkpoint.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
