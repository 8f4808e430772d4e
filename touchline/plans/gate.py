"""Build with a data quality gate: only raw rows that pass the key checks reach the marts."""

from collections.abc import Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from touchline.models.marts import MARTS, build_from_raw
from touchline.models.staging import MENS_RULES, Rules
from touchline.operators.actions import run_concurrently
from touchline.operators.flags import with_membership_flags
from touchline.operators.joins import lookup, union_all
from touchline.operators.versions import filter_not_null
from touchline.plans.controls import CONTROL_COLUMNS, control_row
from touchline.quality.constraints import (
    FOREIGN_KEYS,
    NATURAL_IDS,
    has_null_required_column,
    require_keys,
)
from touchline.schemas import RAW_TABLES
from touchline.sources.positions import POSITION_COLUMNS, with_positions
from touchline.sources.warehouse import BRONZE, GOLD, SILVER, Run, Warehouse

KEPT = "kept"

# Each table comes after the tables it references. Tables in the same tier are independent.
_DEPENDENCY_TIERS = (("tournaments", "players"), ("matches",), ("goals",))


def judge(
    table: str, rows: DataFrame, clean_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Label each row of a raw table with the first validation `outcome` that applies.

    The outcome is `null_key` if a required column is null, `duplicate` for all but one latest row
    per ID, `orphan` if a foreign key has no match in `clean_tables`, and `kept` otherwise. The
    checks use only key columns; their results are joined back to the full rows as flags.
    """
    indexed = with_positions(rows)
    max_version = F.max(F.struct("key_id", *POSITION_COLUMNS)).alias("last")
    latest = indexed.groupBy(NATURAL_IDS[table]).agg(max_version).select("last.*")
    orphans = indexed.select(*POSITION_COLUMNS).limit(0)
    for parent in (parent for child, parent in FOREIGN_KEYS if child == table):
        foreign_key = NATURAL_IDS[parent]
        references = filter_not_null(indexed, foreign_key).select(
            *POSITION_COLUMNS, foreign_key
        )
        unmatched = lookup(
            references,
            clean_tables[parent].select(foreign_key),
            foreign_key,
            "left_anti",
        )
        orphans = orphans.union(unmatched.select(*POSITION_COLUMNS))

    outcome = (
        F.when(has_null_required_column(table), "null_key")
        .when(~F.col("_newest"), "duplicate")
        .when(F.col("_orphan"), "orphan")
        .otherwise(KEPT)
    )
    flagged = with_membership_flags(
        indexed, "_row", "_file", _newest=latest, _orphan=orphans
    )
    return flagged.withColumn("outcome", outcome).drop(
        *POSITION_COLUMNS, "_newest", "_orphan"
    )


def gated_build(
    warehouse: Warehouse, rules: Rules = MENS_RULES, run_id: str | None = None
) -> DataFrame:
    """Split the raw tables using `judge`, validate the clean tables, and then replace the marts.

    Writes `clean_<table>` and `quarantined_<table>` to the silver layer. Quarantine cascades from
    tournaments to matches to goals. The returned report counts the stored rows of each raw table by
    outcome, and has a control row for each `published` mart.
    """
    clean_tables, clean_counts = {}, {}

    def split_table(table: str, run: Run) -> DataFrame:
        classified = judge(table, warehouse.read(BRONZE, table), clean_tables)
        is_valid = F.col("outcome") == KEPT
        warehouse.replace(
            SILVER, f"quarantined_{table}", classified.filter(~is_valid), run
        )
        clean_df = classified.filter(is_valid).drop("outcome")
        clean_counts[table] = _replace_and_count(
            warehouse, f"clean_{table}", clean_df, run
        )
        return warehouse.read(SILVER, f"clean_{table}")

    with warehouse.run(run_id, "gate", rules) as run:
        for tier in _DEPENDENCY_TIERS:
            clean_tables |= run_concurrently(
                warehouse.spark,
                {table: partial(split_table, table, run) for table in tier},
            )
        require_keys(clean_tables)
        writes = {
            name: partial(
                warehouse.replace,
                GOLD,
                name,
                build_from_raw(name, clean_tables.get, rules),
                run,
            )
            for name in MARTS
        }
        run_concurrently(warehouse.spark, writes)
    return _build_report(warehouse, clean_counts)


def _replace_and_count(
    warehouse: Warehouse, table: str, rows: DataFrame, run: Run
) -> int:
    """Replace a silver table and return its row count, observed during the write."""
    observation = Observation()
    if warehouse.replace(
        SILVER, table, rows.observe(observation, F.count("*").alias("rows")), run
    ):
        return observation.get["rows"]
    return warehouse.read(SILVER, table).count()


def _build_report(warehouse: Warehouse, clean_counts: Mapping[str, int]) -> DataFrame:
    count_records = [
        {"object_name": table, "outcome": KEPT, "row_count": clean_counts[table]}
        for table in RAW_TABLES
    ]
    clean_summary = warehouse.spark.createDataFrame(
        pa.Table.from_pylist(count_records)
    ).filter("row_count > 0")
    outcomes = union_all(
        warehouse.read(SILVER, f"quarantined_{table}").select(
            F.lit(table).alias("object_name"), "outcome"
        )
        for table in RAW_TABLES
    )
    quarantine_summary = outcomes.groupBy("object_name", "outcome").agg(
        F.count("*").alias("row_count")
    )
    control_rows = [
        control_row(
            warehouse.read(GOLD, name),
            CONTROL_COLUMNS[name],
            object_name=name,
            outcome="published",
        )
        for name in MARTS
    ]
    return union_all([clean_summary, quarantine_summary, *control_rows])
