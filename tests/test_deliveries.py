"""Tests for the read and shuffle behaviour of a delivery refresh. Malformed files are synthetic."""

import re

import pytest

from tests.support import bag, counting_reads, get_executed_plan, make_df, rows
from touchline.deliveries.audit import count_chunk_records
from touchline.deliveries.files import (
    REQUIRED_FILES,
    lines_to_chunks,
    read_folder_lines,
)
from touchline.deliveries.refresh import (
    AUDIT_TABLE,
    QUARANTINE_TABLE,
    refresh_from_folder,
)
from touchline.operators.joins import semi_join
from touchline.sources.warehouse import BRONZE, Warehouse


def write_delivery(folder, **contents):
    folder.mkdir()
    for table_name, content in contents.items():
        (folder / f"{table_name}.csv").write_bytes(content.encode())


def read_chunks(spark, folder):
    return lines_to_chunks(read_folder_lines(spark, str(folder)))


def test_counting_records_does_not_rescan_them(spark, tmp_path):
    write_delivery(tmp_path / "1", goals="key_id\n" + "1\n" * 50_000)
    counts_df = count_chunk_records(read_chunks(spark, tmp_path))
    with counting_reads(spark) as rows_read:
        assert sum(count for (count,) in rows(counts_df, "record_count")) == 50_000
    assert rows_read[0] <= 2


def test_small_files_are_coalesced_into_few_scratch_files(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "16m",
            "spark.sql.files.minPartitionNum": "1",
        }
    )
    for delivery_id in range(40):
        write_delivery(tmp_path / str(delivery_id), goals="key_id\n1\n2\n")
    assert len(read_chunks(spark, tmp_path).inputFiles()) <= 3


def test_filtering_deliveries_does_not_reshuffle_records(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    write_delivery(tmp_path / "1", goals="key_id\n1\n2\n")
    filtered_df = semi_join(
        read_chunks(spark, tmp_path), make_df(spark, delivery_id=["1"]), "delivery_id"
    )
    assert re.findall(r"Join .*(Inner|LeftSemi)", get_executed_plan(filtered_df)) == [
        "Inner",
        "LeftSemi",
    ]


@pytest.mark.parametrize("split_bytes", ["61", "128m"])
def test_audit_counts_match_loaded_records_for_malformed_files(
    spark, tmp_path, configure, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    configure({"spark.sql.files.maxPartitionNum": "8"})
    write_delivery(
        tmp_path / "odd",
        tournaments="\ufeffkey_id",
        matches="\n" * 150 + "key_id\r\n1\r\n\r\n1\r\nNA\r\none\r\n" + "\n" * 150,
        players="key_id,notes\n" + '1,"a\nb\n""c"",\nd"\n' * 30,
        goals='key_id\n1\n"2\n3\n',
    )
    write_delivery(
        tmp_path / "short", tournaments="", matches="\n\r\n", players='"key_id\n1\n'
    )
    warehouse = Warehouse.temporary(spark)
    refresh_from_folder(str(tmp_path), warehouse)

    expected = {
        "odd": [("present", count) for count in (0, 4, 30, 2)],
        "short": [("empty", None), ("empty", None), ("present", 0), ("missing", None)],
    }
    assert bag(rows(warehouse.read(BRONZE, AUDIT_TABLE))) == bag(
        (delivery_id, name, *audit_entry, delivery_id == "odd")
        for delivery_id, audit_entries in expected.items()
        for name, audit_entry in zip(REQUIRED_FILES, audit_entries)
    )
    assert bag(rows(warehouse.read(BRONZE, "matches"), "key_id")) == bag(
        [(1,), (1,), (None,)]
    )
    assert sorted(rows(warehouse.read(BRONZE, QUARANTINE_TABLE))) == [
        ("odd", "goals.csv", "unclosed_quote", None, None, '"2\n3'),
        ("odd", "matches.csv", "bad_integer", "key_id", "one", "one"),
    ]
