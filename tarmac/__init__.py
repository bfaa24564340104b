"""tarmac: search and reporting over country -> airport -> runway hierarchies on Spark.

Every operator is a function from DataFrames to DataFrames built only from
Spark SQL expressions, so Catalyst can prune columns, push filters down to the
scan, pick join strategies and run partial (map-side) aggregation.

Sub-packages:

* ``tarmac.functions``  column expressions (key validity, substring search,
  CSV field splitting) and positional helpers.
* ``tarmac.sources``    table readers, the key-validating loaders, raw CSV
  text parsing and JSON/text import and export.
* ``tarmac.operators``  joins, aggregates, rankings, nesting, search,
  data-quality checks, sketches, duplicate grouping and the change feed.
* ``tarmac.plans``      end-to-end jobs: the report, the start-up report,
  the cached service and the partitioned hierarchy table; ``tarmac.plans.jobs``
  binds every job to a folder of Parquet tables.
* ``tarmac.streaming``  Structured Streaming versions of the feed, CSV and
  counting jobs.
"""

__version__ = "0.1.0"
