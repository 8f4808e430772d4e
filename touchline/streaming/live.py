"""Streaming jobs on the live goal feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.models.sides import sum_columns
from touchline.operators.versions import filter_not_null
from touchline.sources.commits import CommitFolder, UpsertTable
from touchline.streaming import feed
from touchline.streaming.job import StreamJob


def deduplicate_messages(stream: DataFrame, key: str) -> DataFrame:
    """Emit the earliest message per key once, ranked by `received_at` and `message_id`.

    Unlike `dropDuplicates`, this picks the earliest message within a batch and deduplicates before
    the shuffle. If an earlier message arrives in a later batch, it is emitted as a correction.
    """
    sort_keys = ["received_at", "message_id", "batch_time"]
    other_columns = [name for name in stream.columns if name not in sort_keys]
    return (
        stream.withColumn("batch_time", F.current_timestamp())
        .groupBy(key)
        .agg(
            F.min(F.struct(*sort_keys, *other_columns)).alias("first"),
            F.max("batch_time").alias("now"),
        )
        .filter(F.col("first.batch_time") == F.col("now"))
        .select(*[F.col("first")[name].alias(name) for name in stream.columns])
    )


class GoalStream(StreamJob):
    """Keeps the first announcement of each goal, no matter how late duplicates arrive."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.goals = UpsertTable(spark, f"{folder}/goals", ["goal_id"])

    def transform(self, stream: DataFrame) -> DataFrame:
        announcements = stream.filter(feed.is_goal() & F.col("goal_id").isNotNull())
        columns = ["goal_id", *announcements.drop("goal_id", "kind").columns]
        return deduplicate_messages(announcements.select(*columns), "goal_id")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.goals.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.goals.read()


class WindowCountStream(StreamJob):
    """Counts announcements and revokes per one-hour sliding window (at most four rows per hour)."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counts = CommitFolder(spark, f"{folder}/counts")

    def transform(self, stream: DataFrame) -> DataFrame:
        messages = filter_not_null(stream, "event_time").filter(
            feed.is_goal() | feed.is_revoke()
        )
        projected = messages.select("message_id", "received_at", "kind", "event_time")
        return deduplicate_messages(projected, "message_id")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        counts = feed.count_by_sliding_window(batch_df)
        if self.counts.newest(before=batch_id):
            combined = counts.unionByName(self.counts.read_newest(before=batch_id))
            by_window = combined.groupBy("window_start", "window_end")
            counts = by_window.agg(*sum_columns("announcements", "revokes"))
        self.counts.write(counts, batch_id)

    def read(self) -> DataFrame:
        return self.counts.read_newest()


class ScoreStream(StreamJob):
    """Maintains live match scores. A batch reads one stored row per affected goal and match."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.goals = UpsertTable(spark, f"{folder}/goals", ["match_id", "goal_id"])
        self.scores = UpsertTable(spark, f"{folder}/scores", ["match_id"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        before, after = self.goals.combine(
            feed.extract_goal_facts(batch_df), batch_id, feed.condense_goals
        )
        self.scores.add(feed.compute_score_deltas(before, after), batch_id)

    def read(self) -> DataFrame:
        return self.scores.read()


class BurstStream(StreamJob):
    """Maintains each match's scoring bursts, updating them when late messages arrive.

    A batch reads the timings of the affected goals and the ten-minute counts of their matches.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.goals = UpsertTable(spark, f"{folder}/goals", ["match_id", "goal_id"])
        self.slots = UpsertTable(spark, f"{folder}/slots", ["match_id"])
        self.bursts = UpsertTable(spark, f"{folder}/bursts", ["match_id"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        before, after = self.goals.combine(
            feed.extract_timing_facts(batch_df), batch_id, feed.condense_timings
        )
        _, slots = self.slots.combine(
            feed.compute_slot_deltas(before, after), batch_id, feed.condense_slots
        )
        self.bursts.upsert(feed.bursts(slots), batch_id)

    def read(self) -> DataFrame:
        return self.bursts.read()


class RevocationStream(StreamJob):
    """Joins each revoke to the announcements that it overturns, regardless of arrival order.

    A batch reads only the stored messages that share its goal IDs and time slots.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.facts = UpsertTable(spark, f"{folder}/facts", ["goal_id", "slot"])
        self.pairs = UpsertTable(spark, f"{folder}/pairs", ["goal_id", "slot"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        _, facts = self.facts.combine(
            feed.extract_revocation_facts(batch_df), batch_id, lambda df: df.distinct()
        )
        self.pairs.upsert(feed.revocations(facts), batch_id)

    def read(self) -> DataFrame:
        return self.pairs.read().drop("slot")
