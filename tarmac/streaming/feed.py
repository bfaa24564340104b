"""The airport change feed as a stream.

Changes per country and hour, and rows that arrive late.  Each batch logs what
it holds and results are read from the log, so repeated rows count once
however far apart they arrive.  See ``tarmac.streaming.airports`` for the table
that the feed changes.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.operators import feed as feed_ops
from tarmac.streaming.common import delay_micros, read_log, write_batch

CHANGE_SCHEMA = "seq bigint, op string, window_start timestamp_ntz, iso_country string"


def _start(df: DataFrame, checkpoint_dir: str, available_now: bool, sink):
    writer = (df.writeStream.foreachBatch(sink)
              .option("checkpointLocation", checkpoint_dir))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _lateness_micros(lateness_seconds: int) -> int:
    return lateness_seconds * 1_000_000


def _hour(name: str) -> Column:
    """The zone-less timestamp column ``name`` truncated to the hour."""
    epoch = "timestamp_ntz'1970-01-01 00:00:00'"
    hours = f"CAST(floor(timestampdiff(MICROSECOND, {epoch}, {name}) / 3600000000) AS INT)"
    return F.expr(f"timestampadd(HOUR, {hours}, {epoch})")


def _hourly_totals(changes: DataFrame) -> DataFrame:
    return changes.select("seq", "op", "window_start", "iso_country").distinct().groupBy(
        "window_start", "iso_country").agg(
        F.count(F.when(F.col("op") == "upsert", 1)).alias("n_upserts"),
        F.count(F.when(F.col("op") == "delete", 1)).alias("n_deletes"))


def start_feed_windows(feed: DataFrame, out_dir: str, checkpoint_dir: str,
                       lateness_seconds: int = 7200, available_now: bool = True) -> StreamingQuery:
    """Count upserts and deletes per country and hour, leaving out rows that arrive too late.

    A row counts when it arrives at most ``lateness`` after its event time.
    Each batch logs its counted rows (``changes``) and the latest arrival
    (``progress``).  Hours whose end plus ``lateness`` that arrival has reached
    are written once to ``closed``.  The bound is on arrival times, which an
    event-time watermark cannot express.  A batch reads only logs up to its own,
    so one that is replayed after a stop writes the same rows again.
    """
    spark = feed.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.agg(F.max("arrival_time").alias("latest")), f"{out_dir}/progress", batch_id)
        in_time = feed_ops.used(batch).filter(
            delay_micros("event_time", "arrival_time") <= _lateness_micros(lateness_seconds))
        write_batch(in_time.select("seq", "op", _hour("event_time").alias("window_start"), "iso_country").distinct(),
                    f"{out_dir}/changes", batch_id)
        reached = read_log(spark, f"{out_dir}/progress", "latest timestamp_ntz").filter(F.col("batch_id") <= batch_id)
        latest, before = reached.agg(
            F.max("latest"), F.max(F.when(F.col("batch_id") < batch_id, F.col("latest")))).first()
        # Compared with the plain column, so that the Parquet scan skips row groups of other hours.
        wait = datetime.timedelta(hours=1, seconds=lateness_seconds)
        newly_closed = F.lit(False) if latest is None else F.col("window_start") <= _ntz(latest - wait)
        if before is not None:
            newly_closed &= F.col("window_start") > _ntz(before - wait)
        changes = read_log(spark, f"{out_dir}/changes", CHANGE_SCHEMA).filter(F.col("batch_id") <= batch_id)
        write_batch(_hourly_totals(changes.filter(newly_closed)), f"{out_dir}/closed", batch_id)

    return _start(feed, checkpoint_dir, available_now, sink)


def _ntz(value: datetime.datetime) -> Column:
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def current_feed_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(window_start, iso_country, n_upserts, n_deletes)``: the totals of all hours so far."""
    return _hourly_totals(read_log(spark, f"{out_dir}/changes", CHANGE_SCHEMA))


def closed_feed_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The same rows for the hours that can no longer change."""
    return read_log(spark, f"{out_dir}/closed", "window_start timestamp_ntz, iso_country string, "
                                                "n_upserts bigint, n_deletes bigint").drop("batch_id")


def late_rows(feed: DataFrame, lateness_seconds: int = 7200) -> DataFrame:
    """Distinct feed rows that arrived more than ``lateness`` after their event, with ``delay_seconds``."""
    return (feed.filter(delay_micros("event_time", "arrival_time") > _lateness_micros(lateness_seconds))
            .select("seq", "airport_id", "event_time", "arrival_time",
                    F.floor(delay_micros("event_time", "arrival_time") / 1_000_000).cast("bigint").alias("delay_seconds"))
            .distinct())


def start_late_rows(feed: DataFrame, out_dir: str, checkpoint_dir: str,
                    lateness_seconds: int = 7200, available_now: bool = True) -> StreamingQuery:
    """Log each batch's late rows in the side table ``<out_dir>/late``.

    However far out of order rows reach the stream, none is left out: copies
    within a batch are dropped here, those of other batches on reading.
    """
    return _start(feed, checkpoint_dir, available_now,
                  lambda batch, batch_id: write_batch(late_rows(batch, lateness_seconds), f"{out_dir}/late", batch_id))


def current_late_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(seq, airport_id, event_time, arrival_time, delay_seconds)``: every late row so far, once."""
    return read_log(spark, f"{out_dir}/late", "seq bigint, airport_id string, event_time timestamp_ntz, "
                                              "arrival_time timestamp_ntz, delay_seconds bigint").drop("batch_id").distinct()
