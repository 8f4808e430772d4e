"""Read delivered CSV files from per-delivery folders or from a table with one row per file.

Both sources are converted to chunks. Each chunk row contains the file's key columns, its `header`
as an array of column names (null for an empty file) and a batch of `records` as a string array.
"""

from collections.abc import Iterator
from urllib.parse import quote

from pyarrow import RecordBatch
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.csv_text import split_fields, split_records
from touchline.operators.joins import lookup
from touchline.schemas import RAW_TABLES
from touchline.session import defaults, listing_settings
from touchline.sources.arrivals import create_file_stream_reader
from touchline.sources.csv_records import (
    RECORDS_PER_CHUNK,
    assemble_records,
    read_lines,
)
from touchline.sources.files import list_files_recursive, make_folder, qualify_path

REQUIRED_FILES = tuple(f"{table}.csv" for table in RAW_TABLES)

# Spark's default 4 MB file open cost packs only a few small files into each task. Task overhead is
# far higher here: each task also calls Python and writes a scratch file that later steps reopen.
SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": "128k"}


def filter_required_files(files_df: DataFrame) -> DataFrame:
    """Keep only the files that correspond to a raw table."""
    return files_df.filter(F.col("file_name").isin(*REQUIRED_FILES))


def split_into_chunks(files_df: DataFrame) -> DataFrame:
    """Split each file's `content` into chunks and repartition to avoid skew from large files."""
    key_columns = [name for name in files_df.columns if name != "content"]
    starts = F.sequence(
        F.lit(2), F.greatest(F.size("lines"), F.lit(2)), F.lit(RECORDS_PER_CHUNK)
    )
    chunks = F.transform(
        starts, lambda start: F.slice("lines", start, RECORDS_PER_CHUNK)
    )
    return (
        files_df.select(*key_columns, split_records("content").alias("lines"))
        .select(
            *key_columns,
            split_fields(F.get("lines", 0)).alias("header"),
            chunks.alias("pieces"),
        )
        .select(
            *key_columns,
            "header",
            F.posexplode_outer("pieces").alias("chunk", "records"),
        )
        .repartition(*key_columns, "chunk")
        .drop("chunk")
    )


def unpack_files(
    files_df: DataFrame, folder: str, subfolder: Column | str = "delivery_id"
) -> None:
    """Write each row's content to `<folder>/<subfolder>/<file_name>` in parallel.

    Spark's writers cannot set file names, so tasks write through Arrow. Task retries are
    idempotent. File names are percent-encoded to prevent path traversal.
    """
    spark = files_df.sparkSession
    make_folder(spark, folder)
    uri = quote(qualify_path(spark, folder), safe=":/@").replace("s3a://", "s3://")

    def write_partition(batches: Iterator[RecordBatch]) -> Iterator[RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for file in batch.to_pylist():
                parent = f"{root}/{file['subfolder']}"
                fs.create_dir(parent)
                name = quote(file["name"], safe="") + (
                    "" if file["name"].strip(".") else "%"
                )
                with fs.open_output_stream(
                    f"{parent}/{name}", compression=None
                ) as stream:
                    stream.write(file["content"])
        yield from ()

    payload_df = files_df.select(
        subfolder, "file_name", F.col("content").cast("binary")
    )
    write_df = payload_df.toDF("subfolder", "name", "content").mapInArrow(
        write_partition, "nothing int"
    )
    write_df.write.format("noop").mode("append").save()


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List each file's `delivery_id` and `file_name`, including unexpected and empty files."""
    with defaults(spark, listing_settings(spark, folder)):
        return list_files_recursive(spark, folder).select(*file_key_columns())


def read_folder_lines(
    spark: SparkSession, folder: str, streaming: bool = False, **options: str
) -> DataFrame:
    """Read the lines of the required files under a folder, in batch or streaming mode."""
    reader = (
        create_file_stream_reader(spark)
        if streaming
        else spark.read.option("recursiveFileLookup", True)
    )
    glob_pattern = "{" + ",".join(REQUIRED_FILES) + "}"
    with defaults(spark, listing_settings(spark, folder)):
        return read_lines(
            reader.options(pathGlobFilter=glob_pattern, **options), folder
        )


def lines_to_chunks(lines_df: DataFrame) -> DataFrame:
    """Assemble `read_folder_lines` output into chunks with `delivery_id` and `file_name`.

    One chunk per file carries the file's total record count in `file_records`.
    """
    with defaults(lines_df.sparkSession, SMALL_FILES_CONF):
        files_df, chunks_df = assemble_records(lines_df)
    # Stored headers compress so well that Spark would broadcast them regardless of the file count.
    headers_df = files_df.select("path", *file_key_columns(), "header").hint(
        "shuffle_hash"
    )
    joined_df = lookup(chunks_df, headers_df, "path")
    return joined_df.select(
        "delivery_id", "file_name", "header", "records", "file_records"
    )


def file_key_columns() -> list[Column]:
    """Extract `delivery_id` (the parent folder name) and `file_name` from the `path` column."""
    parts = F.split("path", "/")
    return [
        F.element_at(parts, -2).alias("delivery_id"),
        F.element_at(parts, -1).alias("file_name"),
    ]
