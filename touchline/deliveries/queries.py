"""Delivery jobs for a data folder's `csv_files` table, which has one row per delivered file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.deliveries import audit, files, records
from touchline.deliveries.refresh import QUARANTINE_TABLE, refresh_from_folder
from touchline.models.marts import TEAMS_MART, sort_for_display
from touchline.operators.joins import lookup
from touchline.sources.scratch import scratch_path
from touchline.sources.tables import read_table
from touchline.sources.warehouse import BRONZE, GOLD, Warehouse


def _unpack_to_folder(files_df: DataFrame) -> str:
    folder = scratch_path(files_df.sparkSession, "deliveries")
    files.unpack_files(files_df, folder)
    return folder


def _write_and_read_bronze(table: str, df: DataFrame) -> DataFrame:
    warehouse = Warehouse.temporary(df.sparkSession)
    warehouse.replace(BRONZE, table, df)
    return warehouse.read(BRONZE, table)


def csv_typed_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid records from match files of any column layout into one typed raw table."""
    files_df = read_table(spark, data_dir, "csv_files").filter(
        F.col("file_name") == "matches.csv"
    )
    chunks_df = files.lines_to_chunks(
        files.read_folder_lines(spark, _unpack_to_folder(files_df))
    )
    file_ids_df = files_df.select(F.col("delivery_id").cast("string"), "file_id")
    validated_df = records.validate_records(
        lookup(chunks_df, file_ids_df, "delivery_id")
    )
    return _write_and_read_bronze(
        "matches", records.parse_valid_records(validated_df, "matches", "file_id")
    )


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered records that fail validation, with the rejection reason."""
    files_df = files.filter_required_files(read_table(spark, data_dir, "csv_files"))
    chunks_df = files.split_into_chunks(
        files_df.select("file_id", "file_name", "content")
    )
    return _write_and_read_bronze(
        QUARANTINE_TABLE, records.rejected(records.validate_records(chunks_df))
    ).drop("record")


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of the delivered files and report schema drift."""
    return audit.infer_schemas(read_table(spark, data_dir, "csv_files"))


def csv_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of the four required files each delivery contains, with record counts."""
    files_df = read_table(spark, data_dir, "csv_files")
    return audit.audit_deliveries(audit.count_file_records(files_df))


def refresh_from_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse from the complete deliveries, and return the team mart."""
    warehouse = Warehouse.temporary(spark)
    refresh_from_folder(
        _unpack_to_folder(read_table(spark, data_dir, "csv_files")), warehouse
    )
    return sort_for_display(TEAMS_MART, warehouse.read(GOLD, TEAMS_MART))
