"""The joined hierarchy as a Parquet table partitioned by country code.

A later search for a country code reads only that code's folder.  Rows are
first spread over ``(country_code, bucket)`` with a hash of the airport and
runway ids as the bucket and a number of buckets that follows the code's row
count, so a country holding a large share of the rows is written by many
tasks in parallel while a small country lands in one file.  The write
replaces the whole table.  Codes are kept exactly as they
are (quotes, spaces, lower case); the table is read back with an explicit
schema so partition values are never re-typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.feed import APPLY_AIRPORT_FEED_SQL
from tarmac.operators.joins import HIERARCHY_COLUMNS, HIERARCHY_SQL, join_hierarchy
from tarmac.operators.search import match_countries
from tarmac.session import fresh_dir

HIERARCHY_SCHEMA = ", ".join(f"{c} string" for c in HIERARCHY_COLUMNS)


def _spread(hierarchy: DataFrame, rows_per_code: DataFrame, rows_per_file: int) -> DataFrame:
    """``hierarchy`` dealt to tasks by code and bucket, with ``ceil(n / rows_per_file)`` buckets for a code."""
    buckets = rows_per_code.select(
        "country_code",
        F.greatest(F.lit(1), F.ceil(F.col("n") / F.lit(rows_per_file))).cast("int").alias("_nb"))
    bucket = F.pmod(F.xxhash64("airport_id", "runway_id"), F.col("_nb"))
    return hierarchy.join(F.broadcast(buckets), "country_code").repartition(
        F.col("country_code"), bucket).select(*HIERARCHY_COLUMNS)


def write_hierarchy_table(hierarchy: DataFrame, path: str, rows_per_code: DataFrame | None = None,
                          rows_per_file: int = 1_000_000, replace: str = "static") -> None:
    """Write ``hierarchy`` partitioned by ``country_code``, replacing the table.

    With ``replace="dynamic"`` only the countries that ``hierarchy`` holds are replaced.

    Each code is spread over ``ceil(rows / rows_per_file)`` tasks (at least
    one): a small country becomes one file, a country holding a large share of
    the rows is written by many tasks in parallel.  ``rows_per_code``
    (``country_code, n``) gives the row counts when they are already known
    from aggregates; otherwise they are counted from ``hierarchy``.  The
    per-code table has one row per country code, a bounded dimension that is
    broadcast, so the hierarchy is shuffled only once, to its files.
    """
    if rows_per_code is None:
        rows_per_code = hierarchy.groupBy("country_code").agg(F.count(F.lit(1)).alias("n"))
    (_spread(hierarchy, rows_per_code, rows_per_file)
     .write.mode("overwrite")
     .option("partitionOverwriteMode", replace)
     .option("maxRecordsPerFile", rows_per_file)
     .partitionBy("country_code")
     .parquet(path))


def read_hierarchy_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(HIERARCHY_SCHEMA).parquet(path).select(*HIERARCHY_COLUMNS)


def _digests(hierarchy: DataFrame) -> DataFrame:
    """``(country_code, n, digest)``: what tells two versions of a country apart, whatever the row order."""
    return hierarchy.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*[F.coalesce(F.concat(F.lit("="), c), F.lit("")) for c in HIERARCHY_COLUMNS])
              .cast("decimal(20,0)")).alias("digest"))


def refresh_hierarchy_table(path: str, countries: DataFrame, airports: DataFrame, runways: DataFrame,
                            touched_codes: DataFrame) -> None:
    """Bring the written table up to date with the valid tables, rewriting only countries that changed.

    ``touched_codes`` (``code``) lists the countries that may have changed.
    Their rows are joined anew and compared with the written ones by digest;
    folders of all other countries, and of those found equal, stay as they are.
    The joined rows are kept in a Parquet folder of their own, which is far
    smaller than a checkpoint, and codes are broadcast: no join moves the rows.
    """
    spark = countries.sparkSession
    codes = F.broadcast(touched_codes.select("code").distinct().checkpoint())
    near = countries.join(codes, "code", "left_semi")
    joined = fresh_dir(spark, "hierarchy-joined")
    join_hierarchy(
        near, airports.join(codes, airports["iso_country"] == codes["code"], "left_semi"), runways).write.parquet(joined)
    rows = read_hierarchy_table(spark, joined)
    written = read_hierarchy_table(spark, path).join(
        codes.withColumnRenamed("code", "country_code"), "country_code", "left_semi")
    changed = _digests(rows).join(_digests(written), ["country_code", "n", "digest"], "left_anti").select(
        "country_code", "n").checkpoint()
    write_hierarchy_table(rows.join(F.broadcast(changed), "country_code", "left_semi"), path, changed, replace="dynamic")


def search_hierarchy_table(spark: SparkSession, path: str, countries: DataFrame,
                           term: str = "ar") -> DataFrame:
    """Search leaf rows from the partitioned table, reading only matching codes.

    The term is matched against the small validated country table first; the
    join of the partitioned table with those codes on ``country_code`` lets
    dynamic partition pruning skip every other country's folder, and the
    country names are checked on the rows read.
    """
    matched = match_countries(countries, term).select(
        F.col("code").alias("_code"), F.col("name").alias("_name")).distinct()
    table = read_hierarchy_table(spark, path)
    hit = (table["country_code"] == matched["_code"]) & (table["country_name"] == matched["_name"])
    return table.join(matched, hit, "left_semi")


REFRESHED_HIERARCHY_SQL = HIERARCHY_SQL.replace("FROM airports\n", f"FROM ({APPLY_AIRPORT_FEED_SQL})\n")
