"""rivulet: batch and streaming event analytics on Apache Spark.

The library re-expresses a suite of event-processing jobs (word counts, case
report totals, temperature routing, lookup enrichment, time/count/session
windows, late-data handling, sequence patterns and delivery to external
stores) as PySpark DataFrame and Structured Streaming code.

Layout:
  sources/    readers: parquet tables, queue records, JDBC, CSV lines, custom sources
  functions/  column expressions shared by the jobs (splitting, trimming, numbers, time)
  operators/  DataFrame -> DataFrame building blocks (parsing, running aggregates,
              sessions, windows, lateness, patterns, lookups, partitioning)
  plans/      the named jobs, each a function of (spark, data_dir)
  streaming/  stream replay, stateful processors and sinks
"""

__version__ = "0.1.0"
