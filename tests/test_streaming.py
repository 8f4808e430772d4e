"""Test streaming crash recovery and out-of-order input. `test_statements` covers in-order input."""

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import bag, counting_reads, rows, select, table
from touchline.cli import STREAMS
from touchline.deliveries.files import read_folder_lines, unpack_files
from touchline.schemas import SCHEMAS
from touchline.sources.arrivals import read_parquet_stream
from touchline.sources.tables import read_table, read_tables
from touchline.streaming import live
from touchline.streaming.replay import replay

STATEMENTS = {
    "files": "stream_csv_ingest",
    "teams": "stream_team_performance",
    "scorers": "stream_top_scorers",
    "updates": "stream_match_upserts",
    "goals": "stream_goal_dedup",
    "windows": "stream_goal_windows",
    "scores": "stream_live_scores",
    "bursts": "stream_scoring_bursts",
    "revocations": "stream_goal_revocations",
}


def inject_crash_after_write(job):
    original_store = job.store

    def store_then_crash(batch, batch_id):
        original_store(batch, batch_id)
        raise OSError("made-up crash")

    job.store = store_then_crash
    return job


def run_out_of_order_with_a_crash(spark, name, data_dir, folder):
    """Stream two halves that overlap in time, crashing once before the second is checkpointed."""
    job_factory, stream_table, static_tables = STREAMS[name]
    source = read_table(spark, data_dir, stream_table or "csv_files")
    input_dir = f"{folder}/inbox"

    def stream_half(parity):
        half_df = source.filter(F.col(source.columns[0]) % 2 == parity)
        if stream_table:
            half_df.write.parquet(f"{input_dir}/{parity}")
            return read_parquet_stream(spark, input_dir, source.schema)
        unpack_files(half_df, input_dir)
        return read_folder_lines(spark, input_dir, streaming=True)

    def create_job():
        return job_factory(
            spark, f"{folder}/job", **read_tables(spark, data_dir, *static_tables)
        )

    create_job().run(stream_half(1))
    stream = stream_half(0)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        inject_crash_after_write(create_job()).run(stream)
    create_job().run(stream)
    return rows(create_job().read())


@pytest.fixture(scope="module")
def survivors(spark, folders, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")
    data_dir = folders["awkward"]
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(
                run_out_of_order_with_a_crash, spark, name, data_dir, root / name
            )
            for name in STREAMS
        }


def test_in_order_feed_writes_each_goal_once(spark, folders, tmp_path):
    job = live.GoalStream(spark, str(tmp_path))
    replay(job, read_table(spark, folders["awkward"], "goal_feed"), "received_at")
    assert max(bag(rows(job.goals.changes.read_all(), "goal_id")).values()) == 1


def test_running_job_ingests_files_regardless_of_age(spark, folders, tmp_path):
    input_dir = tmp_path / "inbox"
    messages = read_table(spark, folders["awkward"], "goal_feed")
    messages.filter("message_id < 200").repartition(2).write.parquet(f"{input_dir}/new")
    messages.filter("message_id >= 100").write.parquet(f"{tmp_path}/old")
    for file in (tmp_path / "old").iterdir():
        os.utime(file, (1e9, 1e9))

    job = live.WindowCountStream(spark, f"{tmp_path}/job")
    stream = read_parquet_stream(
        spark, str(input_dir), messages.schema, maxFilesPerTrigger="1"
    )
    query = job.start(stream, interval="100 milliseconds")
    try:
        query.processAllAvailable()
        (tmp_path / "old").rename(input_dir / "old")
        # Wait twice: the first call may return based on a file listing started before the rename.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    expected = select(folders["awkward"], "SELECT * FROM stream_goal_windows")
    assert bag(rows(job.read())) == bag(expected)


def announcements(spark, day, match_id, goals):
    """Build goal messages from (goal, minute) pairs, received `day` days after kick-off."""
    kick_off = datetime(2024, 6, 1, 18)
    messages = [
        dict(
            message_id=10_000 * day + i,
            kind="goal",
            goal_id=f"g{goal}",
            match_id=match_id,
            side="home",
            event_time=kick_off + timedelta(minutes=minute),
            received_at=kick_off + timedelta(days=day),
        )
        for i, (goal, minute) in enumerate(goals)
    ]
    return table(spark, "goal_feed", messages)


def test_late_goal_merges_bursts_and_deduplicates_shared_goal(spark, tmp_path):
    job = live.BurstStream(spark, f"{tmp_path}/job")
    input_dir = f"{tmp_path}/inbox"

    def ingest_goals(day, match_id, goals, minutes):
        announcements(spark, day, match_id, zip(goals, minutes)).write.parquet(
            f"{input_dir}/{day}"
        )
        job.run(read_parquet_stream(spark, input_dir, SCHEMAS["goal_feed"]))
        return sorted(rows(job.read(), "match_id", "goals"))

    assert ingest_goals(1, "a", "pqrstp", [0, 5, 15, 35, 36, 40]) == [
        ("a", 3),
        ("a", 3),
    ]
    assert ingest_goals(2, "b", "pqr", [1, 2, 3]) == [("a", 3), ("a", 3), ("b", 3)]
    assert ingest_goals(9, "a", "u", [25]) == [("a", 6), ("b", 3)]


def test_reads_stay_bounded_when_every_batch_updates_same_match(spark, tmp_path):
    job = live.ScoreStream(spark, str(tmp_path))
    reads_per_batch = []
    for day in range(30):
        goals = [(f"{day:02}-{minute}", minute) for minute in range(200)]
        with counting_reads(spark) as read_counts:
            job.store(
                announcements(spark, day, "endless", [("always", 0), *goals]), day
            )
        reads_per_batch += read_counts
    assert rows(job.read()) == [("endless", 6001, 0, 0)]
    # Every eighth batch also compacts the last eight, so compare full compaction cycles.
    assert 0 < sum(reads_per_batch[22:]) <= 1.25 * sum(reads_per_batch[6:14])
