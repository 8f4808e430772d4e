"""Streaming sources for files that arrive in a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from touchline.sources.files import decode_file_uri, literal


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader for all new files, regardless of age.

    By default, Spark ignores files that are more than a week older than the latest file.
    """
    return spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream Parquet files as they arrive. `maxBytesPerTrigger` limits the micro-batch size."""
    return create_file_stream_reader(spark).load(
        literal(folder), "parquet", schema, **options
    )


def list_batch_files(
    spark: SparkSession, checkpoint_dir: str, batch_id: int
) -> DataFrame:
    """Return the `path` of each file in one micro-batch of a query with a single file source.

    Empty files produce no rows in the batch, but are still listed in the checkpoint's source log.
    """
    log_glob = f"{literal(checkpoint_dir)}/sources/0/{{{batch_id},{batch_id}.compact}}"
    entries = spark.read.json(log_glob, schema="path string, batchId long")
    return entries.filter(entries.batchId == batch_id).select(
        decode_file_uri("path").alias("path")
    )
