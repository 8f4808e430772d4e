"""The full refresh pipeline, from source data to marts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from touchline.models.staging import MENS_RULES, Rules
from touchline.operators.actions import DEFAULT_THREADS
from touchline.plans.build import build
from touchline.plans.load import load, store_raw_tables
from touchline.sources.warehouse import Run, Warehouse


def refresh(
    source: str | Mapping[str, DataFrame],
    warehouse: Warehouse,
    rules: Rules = MENS_RULES,
    run_id: str | Run | None = None,
    threads: int = DEFAULT_THREADS,
) -> None:
    """Overwrite the raw tables and, only if that succeeds, rebuild the models.

    `source` is a directory of CSV files or a mapping of raw tables. To resume a failed run, call
    this again with the same `run_id`: completed tables are skipped and the rest are written.
    If the arguments differ or the run has already completed, reusing the id rewrites every table.
    """
    is_directory = isinstance(source, str)
    source_id = (
        source
        if is_directory
        else {name: df.semanticHash() for name, df in source.items()}
    )
    with warehouse.run(run_id, "refresh", source_id, rules) as run:
        if is_directory:
            load(source, warehouse, run_id=run, threads=threads)
        else:
            store_raw_tables(source, warehouse, run, threads)
        build(warehouse, rules=rules, run_id=run, threads=threads)
