"""Delivery audits: file completeness, record counts and schema inference."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.deliveries.files import REQUIRED_FILES, split_into_chunks
from touchline.functions.csv_text import (
    inferred_type,
    split_fields,
    split_records,
    value_sql,
)


def count_file_records(files: DataFrame) -> DataFrame:
    """Count the records after the header in each file's `content`; null if there is no header."""
    record_count = F.size(split_records("content")) - 1
    file_counts = files.select(
        "delivery_id", "file_name", record_count.alias("record_count")
    )
    return file_counts.withColumn("record_count", F.nullif("record_count", F.lit(-1)))


def count_chunk_records(chunks: DataFrame) -> DataFrame:
    """Return one or more partial `record_count` rows per file; null if the file has no header.

    Chunks read from a folder carry a precomputed count, which avoids rescanning their records.
    """
    partial_count = F.size("records")
    if "file_records" in chunks.columns:
        partial_count = F.col("file_records")
        chunks = chunks.filter(partial_count.isNotNull())
    record_count = F.when(F.col("header").isNotNull(), partial_count)
    return chunks.select("delivery_id", "file_name", record_count.alias("record_count"))


def audit_deliveries(record_counts: DataFrame) -> DataFrame:
    """Report the `status` of each required file per delivery: `present`, `empty` or `missing`.

    A delivery is `loadable` if all four files are present.
    """

    def build_file_status(file_name: str) -> Column:
        is_target_file = F.col("file_name") == file_name
        record_count = F.sum(F.when(is_target_file, F.col("record_count")))
        status = F.when(record_count.isNotNull(), "present").when(
            F.bool_or(is_target_file), "empty"
        )
        return F.struct(
            F.lit(file_name).alias("file_name"),
            status.otherwise("missing").alias("status"),
            record_count.alias("record_count"),
        )

    deliveries = record_counts.groupBy("delivery_id").agg(
        F.array(*map(build_file_status, REQUIRED_FILES)).alias("files")
    )
    is_loadable = F.forall("files", lambda file: file["status"] == "present")
    return deliveries.select(
        "delivery_id", F.inline("files"), is_loadable.alias("loadable")
    )


def infer_schemas(files: DataFrame) -> DataFrame:
    """Infer column types for each CSV file independently, and count files per column and type.

    Multiple rows for one column indicate schema drift between deliveries. Records with more
    fields than their header are excluded.
    """
    csv_files = files.filter(F.col("file_name").endswith(".csv")).select(
        "file_id", "file_name", "content"
    )
    valid_records = F.filter(
        F.transform("records", split_fields),
        lambda fields: F.size(fields) <= F.size("header"),
    )
    file_column_stats = (
        split_into_chunks(csv_files)
        .withColumn("fields", F.explode(valid_records))
        .select("*", F.posexplode_outer("header").alias("position", "column_name"))
        .withColumn("field", F.get("fields", F.col("position")))
        .groupBy("file_id", "file_name", "column_name")
        .agg(
            inferred_type("field").alias("inferred_type"),
            F.count("*").alias("records"),
            F.count_if(F.expr(value_sql("field")).isNull()).alias("null_values"),
        )
    )
    return file_column_stats.groupBy("file_name", "column_name", "inferred_type").agg(
        F.count("*").alias("files"),
        F.sum("records").alias("records"),
        F.sum("null_values").alias("null_values"),
    )
