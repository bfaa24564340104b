"""Runway identifier counts maintained while runways arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.sources.loaders import load_runways
from tarmac.streaming.common import read_log, write_batch

UPDATES = "updates"


def start_ident_counts(runways: DataFrame, out_dir: str, checkpoint_dir: str,
                       available_now: bool = True) -> StreamingQuery:
    """Count valid runways per ``le_ident`` as they arrive.

    The running counts live in the state store (checkpointed with the
    progress); each micro-batch writes the identifiers whose count changed to
    ``<out_dir>/updates/batch_id=<n>``.
    """
    counts = load_runways(runways).groupBy("le_ident").agg(
        F.count(F.lit(1)).alias("n_runways"))
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(lambda df, batch_id: write_batch(df, f"{out_dir}/{UPDATES}", batch_id))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_ident_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(le_ident, n_runways)``: the latest count of every identifier seen."""
    log = read_log(spark, f"{out_dir}/{UPDATES}", "le_ident string, n_runways bigint")
    return log.groupBy("le_ident").agg(
        F.max_by("n_runways", "batch_id").cast("bigint").alias("n_runways"))
