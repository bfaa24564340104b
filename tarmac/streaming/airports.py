"""The airport table, its counts and the report kept current from the change feed.

The table lies in buckets by airport id.  Each batch of arrivals is merged into
it: of an airport's record and the batch's, the one with the latest
``event_time``, then the larger ``seq``, stays, so late and repeated arrivals
need no special handling.  Only buckets that change are written, as a new
version beside the old one, and a small log names the buckets each batch wrote.
A batch reads the versions of earlier batches only, so one that is replayed
after a stop writes the same again.

What a batch took from the table and put into it is all that counts and
surfaces per country need: they are the last snapshot plus these changes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions.keys import present
from tarmac.operators import aggregates, feed as feed_ops, ranking
from tarmac.plans.report import REPORT_COLUMNS, assemble_report
from tarmac.streaming.common import read_log, write_batch

RECORD = "id string, name string, iso_country string, type string, iata_code string"
TABLE_SCHEMA = f"{RECORD}, source string, op string, event_time timestamp_ntz, seq bigint, bucket int"
COUNT_SCHEMA = "iso_country string, n_airports bigint"
SURFACE_SCHEMA = "code string, surface string, n bigint"
REPORT_SCHEMA = ("section string, pos bigint, code string, name string, le_ident string, n bigint, surfaces array<string>")
#: The batch number of what was there before the feed.
START = -1


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int").alias("bucket")


def _write_buckets(rows: DataFrame, path: str, batch_id: int) -> None:
    rows.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{path}/batch_id={batch_id}")


def _is_empty(log: DataFrame) -> bool:
    return log.select("batch_id").isEmpty()


def _last(log: DataFrame, before: int | None = None) -> DataFrame:
    """The latest snapshot of a log, or the latest before some batch."""
    if before is not None:
        log = log.filter(F.col("batch_id") < before)
    last = log.select("batch_id").agg(F.max("batch_id")).first()[0]
    return log.filter(F.col("batch_id") == last).drop("batch_id")


def _versions(spark: SparkSession, out_dir: str, before: int | None = None) -> dict[int, int]:
    """The batch that wrote each bucket last."""
    log = read_log(spark, f"{out_dir}/versions", "bucket int")
    if before is not None:
        log = log.filter(F.col("batch_id") < before)
    return {r.bucket: r.batch_id for r in log.groupBy("bucket").agg(F.max("batch_id").alias("batch_id")).collect()}


def _read_buckets(spark: SparkSession, out_dir: str, versions: dict[int, int]) -> DataFrame:
    by_batch: dict[int, list[int]] = {}
    for bucket, batch_id in versions.items():
        by_batch.setdefault(batch_id, []).append(bucket)
    wanted = F.lit(False)
    for batch_id, buckets in by_batch.items():
        wanted |= (F.col("batch_id") == batch_id) & F.col("bucket").isin(buckets)
    return read_log(spark, f"{out_dir}/airports", TABLE_SCHEMA).filter(wanted).drop("batch_id")


def create_table(airports: DataFrame, out_dir: str, buckets: int = 32) -> None:
    """Write the table as it is before the feed, unless ``out_dir`` has one already."""
    spark = airports.sparkSession
    if _versions(spark, out_dir):
        return
    rows = airports.select("id", "name", "iso_country", "type", "iata_code", F.lit("table").alias("source"), F.lit("upsert").alias("op"),
                           F.lit(None).cast("timestamp_ntz").alias("event_time"), F.lit(None).cast("bigint").alias("seq"), _bucket(buckets))
    _write_buckets(rows, f"{out_dir}/airports", START)
    write_batch(spark.range(buckets).select(F.col("id").cast("int").alias("bucket")), f"{out_dir}/versions", START)


def current_airports(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(id, name, iso_country, type, iata_code, source)``: the table with all batches merged."""
    rows = _read_buckets(spark, out_dir, _versions(spark, out_dir))
    return rows.filter("op = 'upsert'").select("id", "name", "iso_country", "type", "iata_code", "source")


def merge_batch(batch: DataFrame, out_dir: str, batch_id: int) -> DataFrame:
    """Merge feed rows into the table; return the rows that went (``n`` = -1) and came (1), checkpointed.

    Feed rows with an unknown op are written to ``<out_dir>/rejects``.
    """
    spark = batch.sparkSession
    write_batch(feed_ops.rejected(batch), f"{out_dir}/rejects", batch_id)
    versions = _versions(spark, out_dir, before=batch_id)
    won = feed_ops.winners(batch).select(
        F.col("airport_id").alias("id"), "w.name", "w.iso_country", "w.type", "w.iata_code", F.lit("feed").alias("source"), "w.op",
        "w.event_time", "w.seq").withColumn("bucket", _bucket(len(versions))).checkpoint()

    def table(of: DataFrame) -> DataFrame:
        return _read_buckets(spark, out_dir, {r.bucket: versions[r.bucket] for r in of.select("bucket").distinct().collect()})

    known = table(won).filter("event_time IS NOT NULL").select("id", F.struct("event_time", "seq").alias("known"))
    newer = won.join(known, "id", "left").filter(
        F.col("known").isNull() | (F.struct("event_time", "seq") > F.col("known"))).drop("known").checkpoint()
    old, ids = table(newer), newer.select("id")
    _write_buckets(old.join(ids, "id", "left_anti").unionByName(newer), f"{out_dir}/airports", batch_id)
    changes = old.join(ids, "id", "left_semi").withColumn("n", F.lit(-1)).unionByName(newer.withColumn("n", F.lit(1))).filter(
        "op = 'upsert'").checkpoint()
    write_batch(newer.select("bucket").distinct(), f"{out_dir}/versions", batch_id)
    return changes


def _start(feed: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool,
           then: Callable[[DataFrame, int], None] = lambda changes, batch_id: None) -> StreamingQuery:
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            then(merge_batch(batch, out_dir, batch_id), batch_id)
        finally:
            batch.unpersist()

    writer = feed.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_merge(airports: DataFrame, feed: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Merge the feed into the table of ``out_dir`` as it arrives."""
    create_table(airports, out_dir)
    return _start(feed, out_dir, checkpoint_dir, available_now)


def _added(last: DataFrame, changes: DataFrame, count: str) -> DataFrame:
    """A snapshot of counts plus changes, without what is down to nothing."""
    keys = [c for c in last.columns if c != count]
    return last.unionByName(changes).groupBy(*keys).agg(F.sum(count).cast("bigint").alias(count)).filter(F.col(count) > 0)


def _counts(airports: DataFrame, n) -> DataFrame:
    return airports.groupBy("iso_country").agg(F.sum(n).cast("bigint").alias("n_airports"))


def start_counts(airports: DataFrame, feed: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep airports per ``iso_country`` of the merged table in ``<out_dir>/counts``, one snapshot per batch."""
    spark = airports.sparkSession
    create_table(airports, out_dir)
    if _is_empty(read_log(spark, f"{out_dir}/counts", COUNT_SCHEMA)):
        write_batch(_counts(airports, F.lit(1)), f"{out_dir}/counts", START)

    def then(changes: DataFrame, batch_id: int) -> None:
        last = _last(read_log(spark, f"{out_dir}/counts", COUNT_SCHEMA), before=batch_id)
        write_batch(_added(last, _counts(changes, F.col("n")), "n_airports"), f"{out_dir}/counts", batch_id)
    return _start(feed, out_dir, checkpoint_dir, available_now, then)


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(iso_country, n_airports)`` after the last batch."""
    return _last(read_log(spark, f"{out_dir}/counts", COUNT_SCHEMA))


def start_report(countries: DataFrame, airports: DataFrame, runways: DataFrame, feed: DataFrame, out_dir: str, checkpoint_dir: str,
                 k: int = 10, available_now: bool = True) -> StreamingQuery:
    """Keep the four-section report in ``<out_dir>/report``, one complete report per batch.

    ``countries`` and ``runways`` are the valid ones.  Runways are reduced to
    the distinct surfaces of each airport id, in the table's buckets, so a
    batch reads only those near its own airports.
    """
    spark = airports.sparkSession
    create_table(airports, out_dir)
    buckets, surfaces_path = len(_versions(spark, out_dir)), f"{out_dir}/runway-surfaces"
    valid = present("id") & present("iso_country")

    def surface_counts(rows: DataFrame, surfaces: DataFrame) -> DataFrame:
        return rows.join(surfaces, "id").groupBy(F.col("iso_country").alias("code"), "surface").agg(F.sum("n").cast("bigint").alias("n"))

    def write_report(batch_id: int) -> None:
        def at(name: str, schema: str) -> DataFrame:
            return read_log(spark, f"{out_dir}/{name}", schema).filter(F.col("batch_id") == batch_id).drop("batch_id")

        counts = aggregates.counted_countries(countries, at("valid-counts", COUNT_SCHEMA).select(
            F.col("iso_country").alias("code"), F.col("n_airports").alias("n_code")))
        surfaces = aggregates.listed_surfaces(countries, at("surfaces", SURFACE_SCHEMA).select("code", "surface"))
        idents = spark.read.schema("pos bigint, le_ident string, n_runways bigint").parquet(f"{out_dir}/idents")
        write_batch(assemble_report(countries, counts, surfaces, idents, k).rows(), f"{out_dir}/report", batch_id)

    if _is_empty(read_log(spark, f"{out_dir}/report", REPORT_SCHEMA)):
        surfaces = runways.select(F.col("airport_ref").alias("id"), "surface").distinct()
        _write_buckets(surfaces.withColumn("bucket", _bucket(buckets)), surfaces_path, START)
        ranking.top_idents(aggregates.ident_counts(runways), k).write.mode("overwrite").parquet(f"{out_dir}/idents")
        rows = airports.filter(valid).withColumn("n", F.lit(1))
        write_batch(_counts(rows, F.col("n")), f"{out_dir}/valid-counts", START)
        write_batch(surface_counts(rows, surfaces), f"{out_dir}/surfaces", START)
        write_report(START)

    def then(changes: DataFrame, batch_id: int) -> None:
        changes = changes.filter(valid)
        near = [r.bucket for r in changes.select("bucket").distinct().collect()]
        surfaces = read_log(spark, surfaces_path, "id string, surface string, bucket int").filter(F.col("bucket").isin(near))
        for name, schema, more, count in (
                ("valid-counts", COUNT_SCHEMA, _counts(changes, F.col("n")), "n_airports"),
                ("surfaces", SURFACE_SCHEMA, surface_counts(changes, surfaces.select("id", "surface")), "n")):
            last = _last(read_log(spark, f"{out_dir}/{name}", schema), before=batch_id)
            write_batch(_added(last, more, count), f"{out_dir}/{name}", batch_id)
        write_report(batch_id)
    return _start(feed, out_dir, checkpoint_dir, available_now, then)


def current_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """The report after the last batch, in the columns of ``Report.rows``."""
    return _last(read_log(spark, f"{out_dir}/report", REPORT_SCHEMA)).select(*REPORT_COLUMNS)
