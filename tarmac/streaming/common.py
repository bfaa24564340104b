"""Stream sources, batch logs and time helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.sources.tables import read_table, table_path

BATCH_COLUMN = "batch_id"


def stream_parquet(spark: SparkSession, folder: str, schema: StructType,
                   file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of the Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Stream the table ``<base_dir>/<name>.parquet``, a file or a folder of part files."""
    schema = read_table(spark, base_dir, name).schema
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(base_dir, name))
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if store.getFileStatus(path).isDirectory():  # raises an error if there is no such table
        return stream_parquet(spark, table_path(base_dir, name), schema)
    return stream_parquet(spark, base_dir, schema, file_glob=f"{name}.parquet")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``<path>/batch_id=<id>``, replacing a replay."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batches of a batch log with their ``batch_id``; empty if nothing was written yet."""
    full = f"{schema}, {BATCH_COLUMN} bigint"
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)


def delay_micros(early: str, late: str) -> Column:
    return F.expr(f"timestampdiff(MICROSECOND, {early}, {late})")


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
