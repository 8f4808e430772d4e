"""The load job: ingest CSV files into the raw tables of the bronze layer."""

from collections.abc import Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from touchline.functions.text import quote_identifier
from touchline.operators.actions import DEFAULT_THREADS, run_concurrently
from touchline.plans.controls import text_chars
from touchline.schemas import RAW_TABLES, SCHEMAS
from touchline.sources import files
from touchline.sources.csv_files import read_csv, write_csv
from touchline.sources.tables import table_path
from touchline.sources.warehouse import BRONZE, Run, Warehouse


def load(
    source_dir: str,
    warehouse: Warehouse,
    tables: Sequence[str] = RAW_TABLES,
    run_id: str | Run | None = None,
    threads: int = DEFAULT_THREADS,
) -> DataFrame:
    """Overwrite each raw table with `<source_dir>/<table>.csv` and return a load report.

    A missing file fails the job before anything is written. The report contains each table's row,
    column, null cell and text character counts, collected during the write.
    """
    spark = warehouse.spark
    paths = {table: f"{source_dir}/{table}.csv" for table in tables}
    missing_paths = [path for path in paths.values() if not files.exists(spark, path)]
    if missing_paths:
        raise FileNotFoundError(
            f"nothing was loaded, for lack of {', '.join(missing_paths)}"
        )

    reads = {
        table: partial(read_csv, spark, paths[table], SCHEMAS.get(table))
        for table in tables
    }
    with warehouse.run(run_id, "load", source_dir) as run:
        writes = {
            table: partial(_load_table, warehouse, table, df, run)
            for table, df in run_concurrently(spark, reads, threads).items()
        }
        report = run_concurrently(spark, writes, threads)
    return spark.createDataFrame(pa.Table.from_pylist(list(report.values())))


def _load_table(warehouse: Warehouse, table: str, rows: DataFrame, run: Run) -> dict:
    metric_cols = _load_metric_columns(rows)
    observation = Observation()
    if warehouse.replace(BRONZE, table, rows.observe(observation, *metric_cols), run):
        metrics = observation.get
    else:
        metrics = warehouse.read(BRONZE, table).agg(*metric_cols).first().asDict()
    return {
        "table_name": table,
        "file_name": f"{table}.csv",
        "row_count": metrics["row_count"],
        "column_count": len(rows.columns),
        "null_cells": metrics["row_count"] * len(rows.columns)
        - metrics["filled_cells"],
        "text_chars": metrics["text_chars"] or 0,
    }


def _load_metric_columns(rows: DataFrame) -> list[Column]:
    non_null_counts = [F.count(quote_identifier(name)) for name in rows.columns]
    return [
        F.count("*").alias("row_count"),
        sum(non_null_counts, F.lit(0)).alias("filled_cells"),
        F.sum(text_chars(rows)).alias("text_chars"),
    ]


def store_raw_tables(
    tables: Mapping[str, DataFrame],
    warehouse: Warehouse,
    run: Run | None = None,
    threads: int = DEFAULT_THREADS,
) -> None:
    """Overwrite raw tables with DataFrames that are already typed."""
    writes = {
        name: partial(warehouse.replace, BRONZE, name, df, run)
        for name, df in tables.items()
    }
    run_concurrently(warehouse.spark, writes, threads)


def attach_raw_tables(
    warehouse: Warehouse, data_dir: str, tables: Sequence[str] = RAW_TABLES
) -> None:
    """Register the Parquet tables in `data_dir` as the bronze layer, without copying them."""
    for table in tables:
        warehouse.attach(BRONZE, table, table_path(data_dir, table), SCHEMAS[table])


def export_source_folder(tables: Mapping[str, DataFrame], source_dir: str) -> None:
    """Write tables to a new directory as CSV files that `load` can read."""
    writes = {
        name: partial(write_csv, df, f"{source_dir}/{name}.csv")
        for name, df in tables.items()
    }
    run_concurrently(next(iter(tables.values())).sparkSession, writes)
