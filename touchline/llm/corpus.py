"""Shared helpers for reading, keying, joining and checkpointing corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.session import defaults
from touchline.sources.scratch import materialize
from touchline.sources.tables import table_path

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from `data_dir` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def doc_key() -> Column:
    """Build `doc`, a compact join key made of `doc_id` and a checksum of the text.

    Unlike `doc_id` alone, it identifies the right text even when ids are null or duplicated.
    """
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.hash("text").alias("checksum")).alias("doc")


DOC_KEY_DDL = "doc struct<doc_id: long, checksum: int>"


def pack_rows(documents_df: DataFrame) -> DataFrame:
    """Add the `doc` key and nest all columns in `row` to avoid clashes with temporary columns."""
    return documents_df.select(doc_key(), F.struct("*").alias("row"))


def join_texts(texts_df: DataFrame, annotations_df: DataFrame, how: str) -> DataFrame:
    """Join full-text rows to the narrow `annotations_df`, which has at most one row per `doc`.

    A shuffle hash join avoids sorting the texts. The annotations grow with the corpus and are never
    broadcast: Spark would estimate their size from their files, a tenth of their in-memory size.
    """
    return texts_df.join(annotations_df.hint("shuffle_hash"), "doc", how)


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Write `df` to the shared scratch directory and let Spark clean up upstream shuffle files."""
    with defaults(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)
