"""Raw CSV lines ingested as they arrive.

A data line can only be parsed once its file's header (line 1) is known, and
the header may arrive in a later micro-batch than some of its lines.  Each
batch therefore

1. logs the headers it brought (``headers/batch_id=<n>``),
2. parses its own data lines plus the lines still waiting from the previous
   batch against every header logged so far,
3. writes the classification, the valid rows of each kind and the rejected
   lines under ``batch_id=<n>``, and
4. logs the lines whose header is still unknown (``pending/batch_id=<n>``).

Everything a batch reads comes from logs of itself and earlier batches, so a
batch replayed after a stop rewrites identical output: nothing is lost or
counted twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.sources import csv_text
from tarmac.streaming.common import read_log, write_batch

LINE_SCHEMA = "file string, line_no bigint, text string"
HEADER_SCHEMA = "file string, kind string, names array<string>"
STATUS_SCHEMA = "file string, line_no bigint, kind string, status string, key1 string, key2 string"


def _ingest_batch(spark: SparkSession, out_dir: str, batch: DataFrame, batch_id: int) -> None:
    lines = batch.select("file", "line_no", "text")
    write_batch(csv_text.headers(lines), f"{out_dir}/headers", batch_id)
    known = (read_log(spark, f"{out_dir}/headers", HEADER_SCHEMA)
             .filter(F.col("batch_id") <= batch_id).drop("batch_id")
             .dropDuplicates(["file"]))
    waiting = (read_log(spark, f"{out_dir}/pending", LINE_SCHEMA)
               .filter(F.col("batch_id") == batch_id - 1).drop("batch_id"))
    todo = csv_text.data_lines(lines).unionByName(waiting)
    parsed = csv_text.with_status(csv_text.parse_data_lines(todo, known)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, rows in csv_text.ingested_tables(parsed).items():
            write_batch(rows, f"{out_dir}/{name}", batch_id)
    finally:
        parsed.unpersist()
    write_batch(todo.join(known, "file", "left_anti"), f"{out_dir}/pending", batch_id)


def start_csv_ingest(lines: DataFrame, out_dir: str, checkpoint_dir: str,
                     available_now: bool = True) -> StreamingQuery:
    """Start ingesting streamed ``csv_lines(file, line_no, text)`` into ``out_dir``."""
    spark = lines.sparkSession
    writer = (lines.writeStream
              .foreachBatch(lambda df, batch_id: _ingest_batch(spark, out_dir, df, batch_id))
              .option("checkpointLocation", checkpoint_dir))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def ingested_status(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(file, line_no, kind, status, key1, key2)`` of every line ingested so far."""
    return read_log(spark, f"{out_dir}/status", STATUS_SCHEMA).drop("batch_id")
