"""Batch and streaming clickstream analytics on Spark.

The package loads page-view logs whose fields carry nested maps and bags of
maps, joins them to user registration tables and rating catalogues, and
builds the reports an analytics team runs over them: revenue and engagement
per user, search-term statistics, unregistered visitors, sorted extracts,
approximate summaries and running totals over streams.

Everything is expressed with the DataFrame API and built-in Spark SQL
functions, so Catalyst prunes columns, pushes filters into the Parquet scan
and plans partial aggregation; no Python UDF runs in any report.

Layout:

* ``functions`` -- column expressions: blank handling, numeric casts,
  validation, decoding and encoding of the nested map and bag text.
* ``sources`` -- readers for the stored tables and raw delimited lines,
  and sinks that write results as Parquet or delimited text.
* ``operators`` -- reusable relational building blocks (joins with checked
  broadcasts and salting for hot keys, skew-safe distinct counts, sorts,
  set operations, sketches, sessionization and connected components).
* ``plans`` -- the reports themselves, plus dataset-level jobs that read a
  dataset root and optionally write the result.
* ``streaming`` -- Structured Streaming versions of the loading and
  running-total jobs.
"""

__version__ = "0.1.0"
