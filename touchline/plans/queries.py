"""Batch job entry points. Each reads a data directory, writes to scratch and returns a report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.models.marts import MARTS, TEAMS_MART, build_from_raw
from touchline.models.staging import MENS_RULES, Rules
from touchline.operators.joins import union_all
from touchline.plans import gate
from touchline.plans.build import STANDARD_MODELS, build
from touchline.plans.load import attach_raw_tables, export_source_folder, load
from touchline.plans.refresh import refresh
from touchline.plans.sample import write_sample
from touchline.schemas import RAW_TABLES
from touchline.sources.database import Database
from touchline.sources.scratch import scratch_path
from touchline.sources.tables import read_tables
from touchline.sources.warehouse import Warehouse


def _export_as_csv(spark: SparkSession, data_dir: str) -> str:
    source_dir = scratch_path(spark, "source")
    export_source_folder(read_tables(spark, data_dir, *RAW_TABLES), source_dir)
    return source_dir


def _build_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    attach_raw_tables(warehouse, data_dir, ["tournaments", "matches", "goals"])
    build(warehouse)
    return warehouse


def load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four raw tables from CSV and return load metrics for each."""
    return load(_export_as_csv(spark, data_dir), Warehouse.temporary(spark))


def gated_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw rows failing a key check, build marts from the rest and return the report."""
    warehouse = Warehouse.temporary(spark)
    attach_raw_tables(warehouse, data_dir)
    return gate.gated_build(warehouse)


def sample_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10% of the editions with all related rows and return row counts per edition."""
    return write_sample(
        read_tables(spark, data_dir, *RAW_TABLES), scratch_path(spark, "sample")
    )
