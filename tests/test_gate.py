"""Tests for the quality gate's scans and its outcomes across storage layouts, on synthetic data."""

import pytest

from tests.support import (
    bag,
    counting_reads,
    make_tournament,
    get_executed_plan,
    match,
    rows,
    select,
    table,
)
from touchline.plans import gate
from touchline.plans.load import attach_raw_tables
from touchline.quality.constraints import FOREIGN_KEYS, find_constraint_violations
from touchline.schemas import RAW_TABLES
from touchline.sources.positions import POSITION_COLUMNS, with_positions
from touchline.sources.tables import read_tables
from touchline.sources.warehouse import SILVER, Warehouse


@pytest.fixture(scope="module")
def gated(spark, folders):
    warehouse = Warehouse.temporary(spark)
    attach_raw_tables(warehouse, folders["sf0.001"])
    report = gate.gated_build(warehouse)
    return report, {
        name: warehouse.read(SILVER, f"clean_{name}") for name in RAW_TABLES
    }


def test_gate_validates_source_files_without_copying(spark, folders):
    raw_tables = read_tables(spark, folders["awkward"], *RAW_TABLES)
    validated_df = gate.judge("players", raw_tables["players"], raw_tables)
    assert set(raw_tables["players"].inputFiles()) <= set(validated_df.inputFiles())


def test_report_does_not_scan_clean_tables(gated):
    report, clean_tables = gated
    for name, clean_df in clean_tables.items():
        assert (name, "kept", clean_df.count(), None) in rows(report)
        assert set(report.inputFiles()).isdisjoint(clean_df.inputFiles())


def test_constraint_checks_scan_each_key_column_of_clean_tables_once(
    spark, gated, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    _, clean_tables = gated
    with counting_reads(spark) as records_read:
        assert "Join" not in get_executed_plan(find_constraint_violations(clean_tables))
    scanned_tables = [*RAW_TABLES, *(source for source, _ in FOREIGN_KEYS)]
    assert records_read == [sum(clean_tables[name].count() for name in scanned_tables)]


@pytest.mark.parametrize(
    "layout", ["two files", "equal names", "multiplied", "in memory"]
)
def test_edge_case_outcomes_are_independent_of_storage_layout(spark, tmp_path, layout):
    edge_cases = [
        (match("a", "A", "B", key_id=-5), "duplicate", "duplicate"),
        (match("a", "A", "B", key_id=2**62), "kept", "duplicate"),
        (match("b", "A", "B", key_id=None), "kept", "duplicate"),
        (match("c", "A", "B", key_id=1), "duplicate", "duplicate"),
        (match("c", None, "B", key_id=2), "null_key", "null_key"),
        (match(None, "A", "B", key_id=3), "null_key", "null_key"),
        (match("", "A", "B", tournament_id="T", key_id=4), "orphan", "duplicate"),
    ]
    source_df = table(spark, "matches", [row for row, *_ in edge_cases]).coalesce(1)
    path = f"{tmp_path}/a b"
    duplicated_df = source_df.crossJoin(spark.range(2)).coalesce(1)
    if layout == "two files":
        source_df.write.parquet(path)
        source_df.write.parquet(path, mode="append")
        duplicated_df = spark.read.parquet(path)
    elif layout == "equal names":
        duplicated_df.write.partitionBy("id").parquet(path)
        duplicated_df = spark.read.parquet(path)
    elif layout == "multiplied":
        source_df.write.parquet(path)
        duplicated_df = spark.read.parquet(path).crossJoin(spark.range(2))
    validated_df = gate.judge(
        "matches",
        duplicated_df,
        {"tournaments": table(spark, "tournaments", [make_tournament()])},
    )
    assert validated_df.columns == [*duplicated_df.columns, "outcome"]
    expected = [
        (row["key_id"], outcome)
        for row, *outcomes in edge_cases
        for outcome in outcomes
    ]
    assert bag(rows(validated_df, "key_id", "outcome")) == bag(expected)


def test_positions_do_not_depend_on_splits_or_filters(spark, tmp_path, configure):
    numbers = spark.range(0, 5000, numPartitions=2)
    numbers.write.option("parquet.block.size", 1024).parquet(f"{tmp_path}/n")
    positions_df = with_positions(spark.read.parquet(f"{tmp_path}/n"))
    all_rows = sorted(rows(positions_df, "id", *POSITION_COLUMNS))
    assert len({row[1:] for row in all_rows}) == 5000
    configure({"spark.sql.files.maxPartitionBytes": "2048"})
    assert (
        sorted(rows(positions_df.filter("id >= 3333"), "id", *POSITION_COLUMNS))
        == all_rows[3333:]
    )


def test_resumed_gate_reports_previously_completed_tables(spark, folders, monkeypatch):
    def raise_os_error(_):
        raise OSError("made-up failure")

    warehouse = Warehouse.temporary(spark)
    attach_raw_tables(warehouse, folders["awkward"])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(gate, "require_keys", raise_os_error)
        gate.gated_build(warehouse, run_id="nightly")
    report = gate.gated_build(warehouse, run_id="nightly")
    assert bag(rows(report)) == bag(
        select(folders["awkward"], "SELECT * FROM gated_build")
    )
