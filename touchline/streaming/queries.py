"""Queries that replay a data folder's tables through streaming jobs, restarting after each batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from touchline.sources.scratch import scratch_path
from touchline.sources.tables import read_table, read_tables
from touchline.streaming import feed, live
from touchline.streaming.ingest import CsvIngestStream
from touchline.streaming.job import StreamJob
from touchline.streaming.marts import (
    MatchUpdateStream,
    TeamPerformanceStream,
    TopScorersStream,
)
from touchline.streaming.replay import replay, replay_files


def _replay_goal_feed(
    spark: SparkSession,
    data_dir: str,
    job_factory: Callable[[SparkSession, str], StreamJob],
) -> DataFrame:
    messages = read_table(spark, data_dir, "goal_feed")
    return replay(
        job_factory(spark, scratch_path(spark, "stream")), messages, "received_at"
    )


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late messages in the live feed for each candidate watermark delay."""
    return feed.count_late_messages(read_table(spark, data_dir, "goal_feed"))


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest delivered files as they arrive, and report file and row counts per raw table."""
    job = CsvIngestStream(spark, scratch_path(spark, "stream"))
    return replay_files(job, read_table(spark, data_dir, "csv_files"))


def stream_team_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the team mart incrementally from a stream of matches."""
    tournaments = read_table(spark, data_dir, "tournaments")
    job = TeamPerformanceStream(spark, scratch_path(spark, "stream"), tournaments)
    return replay(job, read_table(spark, data_dir, "matches"), "key_id")


def stream_top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top 20 scorers incrementally from a stream of goals."""
    tables = read_tables(spark, data_dir, "matches", "tournaments")
    job = TopScorersStream(spark, scratch_path(spark, "stream"), **tables)
    return replay(job, read_table(spark, data_dir, "goals"), "key_id")


def stream_match_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of out-of-order updates into the match table."""
    matches = read_table(spark, data_dir, "matches")
    job = MatchUpdateStream(spark, scratch_path(spark, "stream"), matches)
    return replay(job, read_table(spark, data_dir, "match_updates"), "received_at")


def stream_goal_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the live feed, keeping the first announcement of each goal."""
    return _replay_goal_feed(spark, data_dir, live.GoalStream)


def stream_goal_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live announcements and revokes per one-hour sliding window."""
    return _replay_goal_feed(spark, data_dir, live.WindowCountStream)


def stream_live_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each match's live score, handling duplicate, late and revoked goals."""
    return _replay_goal_feed(spark, data_dir, live.ScoreStream)


def stream_scoring_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of goals in quick succession in the live feed."""
    return _replay_goal_feed(spark, data_dir, live.BurstStream)


def stream_goal_revocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each live revoke to the announcements that it overturns, if any."""
    return _replay_goal_feed(spark, data_dir, live.RevocationStream)
