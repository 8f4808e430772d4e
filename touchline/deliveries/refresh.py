"""End-to-end pipeline from a folder of deliveries to the marts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.deliveries.audit import audit_deliveries, count_chunk_records
from touchline.deliveries.files import lines_to_chunks, read_folder_lines, list_folder
from touchline.deliveries.records import parse_valid_records, validate_records, rejected
from touchline.models.staging import MENS_RULES, Rules
from touchline.operators.actions import cached
from touchline.operators.joins import semi_join, union_all
from touchline.plans.refresh import refresh
from touchline.schemas import RAW_TABLES
from touchline.sources.warehouse import BRONZE, Warehouse

AUDIT_TABLE = "delivery_audit"
QUARANTINE_TABLE = "csv_quarantine"


def refresh_from_folder(
    folder: str,
    warehouse: Warehouse,
    rules: Rules = MENS_RULES,
    run_id: str | None = None,
) -> DataFrame:
    """Rebuild the warehouse from complete deliveries and return the files blocking the rest.

    In addition to the raw tables, the bronze layer stores an audit of all deliveries and a
    quarantine table of rejected records. An invalid record does not fail its file or the job.
    """
    chunks_df = lines_to_chunks(read_folder_lines(warehouse.spark, folder))
    counts_df = union_all(
        [count_chunk_records(chunks_df), list_folder(warehouse.spark, folder)]
    )
    with warehouse.run(run_id, "deliveries", folder, rules) as run:
        warehouse.replace(BRONZE, AUDIT_TABLE, audit_deliveries(counts_df), run)
        audit_df = warehouse.read(BRONZE, AUDIT_TABLE)
        loadable_df = semi_join(chunks_df, audit_df.filter("loadable"), "delivery_id")
        with cached(validate_records(loadable_df)) as validated_df:
            # Populate the cache with one write first. Concurrent writes would each run that stage.
            warehouse.replace(BRONZE, QUARANTINE_TABLE, rejected(validated_df), run)
            tables = {
                table: parse_valid_records(validated_df, table) for table in RAW_TABLES
            }
            refresh(tables, warehouse, rules, run)
    return audit_df.filter(F.col("status") != "present").select(
        "delivery_id", "file_name", "status"
    )
