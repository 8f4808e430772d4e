"""Tests for ingesting many small files without collecting a row per file on the driver."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import counting_reads, get_executed_plan, rows, table
from touchline.deliveries.files import lines_to_chunks, read_folder_lines
from touchline.schemas import RAW_TABLES
from touchline.streaming.ingest import SEEN_FILES_TABLE, CsvIngestStream
from touchline.streaming.replay import replay_files


def test_replay_does_not_launch_file_listing_job(spark, tmp_path):
    file_record = dict(
        file_name="goals.csv", received_at=datetime(2020, 1, 1), content="key_id\n1\n"
    )
    files_df = table(
        spark, "csv_files", [{"delivery_id": n, **file_record} for n in range(40)]
    )
    jvm_context = spark.sparkContext._jsc.sc()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    report = replay_files(CsvIngestStream(spark, str(tmp_path)), files_df)
    assert ("goals", 40, 40, 0) in rows(report)

    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        jvm_context.statusStore().job,
        range(first_job_id, jvm_context.dagScheduler().numTotalJobs()),
    )
    assert not any("Listing leaf files" in job.description().toString() for job in jobs)


def test_file_headers_are_not_broadcast(spark, tmp_path):
    (tmp_path / "goals.csv").write_text("key_id\n1\n")
    plan = get_executed_plan(lines_to_chunks(read_folder_lines(spark, str(tmp_path))))
    (header_join,) = [
        line for line in plan.splitlines() if "Join" in line and "Inner" in line
    ]
    assert "Broadcast" not in header_join


def ingest_delivery(job, inbox, delivery_id, **contents):
    (inbox / delivery_id).mkdir(parents=True, exist_ok=True)
    for name, content in contents.items():
        (inbox / delivery_id / f"{name}.csv").write_text(content)
    job.run(read_folder_lines(job.spark, str(inbox), streaming=True))


def test_report_does_not_scan_loaded_rows(spark, tmp_path):
    job = CsvIngestStream(spark, f"{tmp_path}/job")
    ingest_delivery(job, tmp_path / "in", "1", goals="key_id\n" + "1\n" * 5000)
    with counting_reads(spark) as records_read:
        assert ("goals", 1, 5000, 0) in rows(job.read())
    assert records_read[0] < 50


def test_small_files_in_batch_share_one_partition(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "16m",
            "spark.sql.files.minPartitionNum": "1",
        }
    )
    for delivery_id in range(40):
        (tmp_path / f"in/{delivery_id}").mkdir(parents=True)
        (tmp_path / f"in/{delivery_id}/goals.csv").write_text("key_id\n1\n")
    job = CsvIngestStream(spark, f"{tmp_path}/job")
    partition_counts = []
    job.store = lambda batch_df, _: partition_counts.append(
        batch_df.rdd.getNumPartitions()
    )
    job.run(read_folder_lines(spark, f"{tmp_path}/in", streaming=True))
    assert partition_counts == [1]


def test_report_counts_edge_case_rows_of_committed_batches_once(
    spark, tmp_path, monkeypatch, configure
):
    def raise_os_error(*_):
        raise OSError("made-up crash")

    job = CsvIngestStream(spark, f"{tmp_path}/job")
    inbox = tmp_path / "in"
    assert sorted(rows(job.read())) == [(name, 0, 0, 0) for name in sorted(RAW_TABLES)]
    ingest_delivery(job, inbox, "0", players="")
    assert rows(job.read(), "loaded_rows", "rejected_rows") == [(0, 0)] * len(
        RAW_TABLES
    )

    # The null, duplicate and malformed records are synthetic.
    ingest_delivery(
        job, inbox, "1", goals="key_id\nNA\n1\n1\n", matches="key_id\none\n"
    )
    other_table_counts = [
        ("matches", 1, 0, 1),
        ("players", 1, 0, 0),
        ("tournaments", 0, 0, 0),
    ]
    monkeypatch.setattr(job.tables[SEEN_FILES_TABLE], "write", raise_os_error)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        ingest_delivery(job, inbox, "2", goals="key_id\n1\n")
    assert sorted(rows(job.read())) == [("goals", 1, 3, 0), *other_table_counts]

    restarted_job = CsvIngestStream(spark, f"{tmp_path}/job")
    ingest_delivery(restarted_job, inbox, "2")
    configure({"spark.sql.files.maxPartitionBytes": "512"})
    assert sorted(rows(restarted_job.read())) == [
        ("goals", 2, 4, 0),
        *other_table_counts,
    ]
