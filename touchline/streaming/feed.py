"""Goal feed transformations that the jobs in `live` apply to each micro-batch.

Messages can be duplicated, late or lost, and a revoke can arrive before its goal. They are therefore
converted to facts, which aggregate to the same few rows regardless of order or duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.models.sides import sum_columns, weighted_count
from touchline.operators import running
from touchline.operators.joins import union_all
from touchline.operators.versions import filter_not_null

ALLOWED_DELAYS = (0, 60, 600, 3600, 86400, 604800)

REVOKE_SECONDS = 600
BURST_GAP_SECONDS = 600
BURST_GOALS = 3


def is_goal() -> Column:
    """Return a predicate that matches goal announcements."""
    return F.col("kind") == "goal"


def is_revoke() -> Column:
    """Return a predicate that matches messages revoking a goal."""
    return F.col("kind") == "revoke"


def _interval_seconds(seconds: int) -> Column:
    return F.expr(f"INTERVAL '{seconds}' SECOND")


def _to_whole_seconds(duration: Column) -> Column:
    return duration.cast("interval second").cast("long")


def _time_slot(slot_seconds: int) -> Column:
    """Return the fixed-width slot index of `event_time`, independent of the session time zone."""
    elapsed = F.col("event_time") - F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return F.floor(_to_whole_seconds(elapsed) / slot_seconds)


def count_late_messages(
    goal_feed: DataFrame, allowed_delays: Sequence[int] = ALLOWED_DELAYS
) -> DataFrame:
    """Count the messages that would be late under each watermark delay, given in seconds."""
    timestamped = filter_not_null(goal_feed, "event_time").select(
        "received_at", "message_id", "event_time"
    )
    max_event_time = running.preceding_max("event_time")
    with_max_time = running.over(
        timestamped.distinct(), [], ["received_at", "message_id"], newest=max_event_time
    )
    lag = F.col("newest") - F.col("event_time")
    lateness_stats = [
        F.struct(
            F.lit(seconds).cast("long").alias("allowed_seconds"),
            F.count("*").alias("messages"),
            F.count_if(lag > _interval_seconds(seconds)).alias("late_messages"),
        )
        for seconds in allowed_delays
    ]
    counts = with_max_time.agg(F.array(*lateness_stats).alias("late")).select(
        F.inline("late")
    )
    return counts.withColumn("late_share", F.try_divide("late_messages", "messages"))


def count_by_sliding_window(messages: DataFrame) -> DataFrame:
    """Count announcements and revokes in one-hour windows that slide every 15 minutes.

    `messages` must already be deduplicated.
    """
    counts = messages.groupBy(F.window("event_time", "1 hour", "15 minutes")).agg(
        F.count_if(is_goal()).alias("announcements"),
        F.count_if(is_revoke()).alias("revokes"),
    )
    return counts.selectExpr(
        "window.start AS window_start",
        "window.end AS window_end",
        "announcements",
        "revokes",
    )


def extract_goal_facts(messages: DataFrame) -> DataFrame:
    """Convert messages to goal facts: an `announcement` for a side, or a `revoked` flag."""
    is_announcement = is_goal() & F.col("side").isin("home", "away")
    return (
        filter_not_null(messages, "match_id", "goal_id")
        .filter(is_announcement | is_revoke())
        .select(
            "match_id",
            "goal_id",
            F.when(
                is_announcement, F.struct("received_at", "message_id", "side")
            ).alias("announcement"),
            is_revoke().alias("revoked"),
        )
    )


def condense_goals(facts: DataFrame) -> DataFrame:
    """Aggregate facts to one row per goal. The earliest announcement determines the side."""
    return facts.groupBy("match_id", "goal_id").agg(
        F.min("announcement").alias("announcement"),
        F.bool_or("revoked").alias("revoked"),
    )


def _build_changelog(before: DataFrame, after: DataFrame) -> DataFrame:
    """Union `before` as retractions (`copies` = -1) with `after` as insertions (`copies` = 1)."""
    return union_all(
        df.withColumn("copies", F.lit(weight))
        for df, weight in ((before, -1), (after, 1))
    )


def compute_score_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compute per-match score deltas from aggregated goal facts before and after an update."""
    side = F.col("announcement.side")
    not_revoked = ~F.col("revoked")
    return (
        filter_not_null(_build_changelog(before, after), "announcement")
        .groupBy("match_id")
        .agg(
            weighted_count(not_revoked & (side == "home")).alias("home_goals"),
            weighted_count(not_revoked & (side == "away")).alias("away_goals"),
            weighted_count(F.col("revoked")).alias("revoked_goals"),
        )
    )


def extract_timing_facts(messages: DataFrame) -> DataFrame:
    """Return the ten-minute `slot` and event time of each goal announcement."""
    announcements = filter_not_null(
        messages.filter(is_goal()), "match_id", "goal_id", "event_time"
    )
    time_columns = [F.col("event_time").alias(name) for name in ("first", "last")]
    return announcements.select(
        "match_id",
        "goal_id",
        _time_slot(BURST_GAP_SECONDS).alias("slot"),
        *time_columns,
    )


def _time_range_aggregates() -> list[Column]:
    return [F.min("first").alias("first"), F.max("last").alias("last")]


def condense_timings(facts: DataFrame) -> DataFrame:
    """Aggregate timing facts to one row per goal and slot."""
    return facts.groupBy("match_id", "goal_id", "slot").agg(*_time_range_aggregates())


def compute_slot_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compute deltas per match and slot from aggregated goal timings before and after an update.

    A slot's `goals` are grouped by `last_seen`, the previous slot in which they appeared, if any.
    This lets a session window count distinct goals without tracking their IDs.
    """
    previous_slot = running.preceding_max("slot")
    partition_keys = ["match_id", "goal_id", "copies"]
    timings = running.over(
        _build_changelog(before, after),
        partition_keys,
        ["slot"],
        last_seen=previous_slot,
    )
    return condense_slots(timings.withColumnRenamed("copies", "goals"))


def condense_slots(slots: DataFrame) -> DataFrame:
    """Sum goal counts and merge time ranges per match, slot and `last_seen`."""
    return slots.groupBy("match_id", "slot", "last_seen").agg(
        *_time_range_aggregates(), *sum_columns("goals")
    )


def bursts(slots: DataFrame) -> DataFrame:
    """Return each match's session windows with three or more goals and no gap over ten minutes.

    Announcements in one slot always share a session, which can only extend into the adjacent slot.
    """
    slot_ranges = slots.groupBy("match_id", "slot").agg(*_time_range_aggregates())
    previous_slots = slot_ranges.selectExpr(
        "match_id", "slot + 1 AS slot", "last AS previous"
    )
    within_gap = F.col("first") - F.col("previous") <= _interval_seconds(
        BURST_GAP_SECONDS
    )
    session_starts = slot_ranges.join(
        previous_slots, ["match_id", "slot"], "left"
    ).filter(~within_gap.eqNullSafe(True))
    with_start_markers = union_all(
        [slots, session_starts.selectExpr("match_id", "slot", "slot AS opening")]
    )
    sort_keys = ["slot", F.asc_nulls_last("opening")]
    sessions = running.over(
        with_start_markers,
        ["match_id"],
        sort_keys,
        spell=running.preceding_max("opening"),
    )

    is_new_in_session = F.isnull("last_seen") | (F.col("last_seen") < F.col("spell"))
    return (
        sessions.filter(F.isnull("opening"))
        .groupBy("match_id", "spell")
        .agg(
            *_time_range_aggregates(),
            F.sum(F.when(is_new_in_session, F.col("goals"))).alias("goals"),
        )
        .filter(F.col("goals") >= BURST_GOALS)
        .selectExpr("match_id", "first AS burst_start", "last AS burst_end", "goals")
    )


def extract_revocation_facts(messages: DataFrame) -> DataFrame:
    """Assign each revoke to its ten-minute `slot`, and each announcement to its slot and the next.

    An equi-join on goal and slot then finds every announcement that a revoke can overturn.
    """
    slot = _time_slot(REVOKE_SECONDS)
    slots = F.when(is_goal(), F.array(slot, slot + 1)).when(is_revoke(), F.array(slot))
    return filter_not_null(messages, "goal_id", "event_time").select(
        "goal_id",
        F.explode(slots).alias("slot"),
        "message_id",
        "kind",
        "player_id",
        "event_time",
    )


def revocations(facts: DataFrame) -> DataFrame:
    """Left join each revoke to the announcements of its goal from zero to ten minutes earlier."""
    revokes = facts.filter(is_revoke()).alias("revoke")
    goals = facts.filter(is_goal()).alias("goal")
    revoke_delay = F.col("revoke.event_time") - F.col("goal.event_time")
    join_condition = (
        (F.col("revoke.goal_id") == F.col("goal.goal_id"))
        & (F.col("revoke.slot") == F.col("goal.slot"))
        & revoke_delay.between(_interval_seconds(0), _interval_seconds(REVOKE_SECONDS))
    )
    return revokes.join(goals, join_condition, "left").select(
        F.col("revoke.message_id").alias("revoke_message_id"),
        F.col("goal.message_id").alias("goal_message_id"),
        "revoke.goal_id",
        "goal.player_id",
        _to_whole_seconds(revoke_delay).alias("seconds_to_revoke"),
        "revoke.slot",
    )
