"""Streaming ingestion of delivered files into raw tables."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.deliveries.files import (
    SMALL_FILES_CONF,
    file_key_columns,
    lines_to_chunks,
)
from touchline.deliveries.records import parse_valid_records, validate_records, rejected
from touchline.models.sides import sum_columns
from touchline.operators.actions import cached, run_concurrently
from touchline.operators.joins import union_all
from touchline.schemas import RAW_TABLES, SCHEMAS
from touchline.session import clone_session, defaults
from touchline.sources.arrivals import list_batch_files
from touchline.sources.commits import CommitFolder
from touchline.sources.files import literal
from touchline.streaming.job import StreamJob

QUARANTINE_TABLE = "quarantine"
SEEN_FILES_TABLE = "files"

# Only the DataSource V2 Parquet reader can compute a count from file footers.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class CsvIngestStream(StreamJob):
    """Appends each file from `deliveries.files.read_folder_lines` to its raw table, exactly once.

    Files are loaded whether or not their delivery is complete. Invalid records are quarantined.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        table_names = (*RAW_TABLES, QUARANTINE_TABLE, SEEN_FILES_TABLE)
        self.tables = {
            name: CommitFolder(spark, f"{folder}/{name}") for name in table_names
        }

    def run(
        self, stream: DataFrame, interval: str | None = None, inbox: str | None = None
    ) -> None:
        # A batch's input partitions are planned in the stream's own session, before `store` runs.
        with defaults(stream.sparkSession, SMALL_FILES_CONF):
            super().run(stream, interval, inbox)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(validate_records(lines_to_chunks(batch_df))) as validated:
            # Run one write first to populate the cache. Concurrent writes would each run that stage.
            self.tables[QUARANTINE_TABLE].write(rejected(validated), batch_id)
            records = {
                table: parse_valid_records(validated, table) for table in RAW_TABLES
            }
            writes = {
                name: partial(self.tables[name].write, records[name], batch_id)
                for name in records
            }
            run_concurrently(batch_df.sparkSession, writes, threads=len(writes))
        # Write the file list last: it makes the batch visible in all tables atomically.
        batch_files = list_batch_files(self.spark, self.progress, batch_id).select(
            *file_key_columns()
        )
        self.tables[SEEN_FILES_TABLE].write(batch_files, batch_id)

    def read_table(self, name: str) -> DataFrame:
        """Read the committed batches of a raw table, the quarantine or the seen files table."""
        return self.tables[name].read_all(before=self._next_batch())

    def read(self) -> DataFrame:
        """Return the number of files seen, rows loaded and rows rejected per raw table."""
        table_name_column = F.substring_index("file_name", ".", 1).alias("table_name")
        count_columns = ["files", "loaded_rows", "rejected_rows"]
        zero_counts = self.spark.range(1).select(
            F.explode(F.lit(list(RAW_TABLES))).alias("table_name"),
            *[F.lit(0).alias(name) for name in count_columns],
        )
        partial_counts = []
        if next_batch_id := self._next_batch():
            partial_counts = [
                self.read_table(SEEN_FILES_TABLE).select(
                    table_name_column, F.lit(1).alias("files")
                ),
                self.read_table(QUARANTINE_TABLE).select(
                    table_name_column, F.lit(1).alias("rejected_rows")
                ),
                self._loaded_rows(next_batch_id),
            ]
        return (
            union_all([zero_counts, *partial_counts])
            .groupBy("table_name")
            .agg(*sum_columns(*count_columns))
        )

    def _next_batch(self) -> int:
        latest_commit = self.tables[SEEN_FILES_TABLE].newest()
        return latest_commit.number + 1 if latest_commit else 0

    def _loaded_rows(self, next_batch_id: int) -> DataFrame:
        """Count each raw table's rows in batches before `next_batch_id`, from Parquet footers only."""
        pushdown_session = clone_session(self.spark, _AGGREGATE_PUSHDOWN_SETTINGS)

        def count_rows(table: str) -> DataFrame:
            paths = [
                literal(commit.path)
                for commit in self.tables[table].commits(next_batch_id)
            ]
            table_df = pushdown_session.read.schema(SCHEMAS[table]).parquet(*paths)
            return table_df.agg(
                F.lit(table).alias("table_name"), F.count("*").alias("loaded_rows")
            )

        row_counts = [
            row.asDict() for row in union_all(map(count_rows, RAW_TABLES)).collect()
        ]
        return self.spark.createDataFrame(pa.Table.from_pylist(row_counts))
