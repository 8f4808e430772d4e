"""Match version history (SCD Type 2) for reproducing past results."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.changes.updates import snapshot_to_updates, get_valid_updates
from touchline.models.marts import team_performance
from touchline.models.staging import MENS_RULES, Rules, conform_matches, in_scope
from touchline.operators import running
from touchline.operators.joins import lookup
from touchline.operators.versions import get_latest_records

TRACKED_COLUMNS = (
    "tournament_id",
    "match_date",
    "home_team_name",
    "away_team_name",
    "home_team_score",
    "away_team_score",
    "result",
)


def build_version_history(matches: DataFrame, match_updates: DataFrame) -> DataFrame:
    """Build one row per match version, valid over the interval [`valid_from`, `valid_to`).

    `valid_from` is null for the snapshot row, and `valid_to` is null for the current row. A delete
    closes a version without opening a new one. Updates to a match with the same `changed_at` are
    deduplicated, keeping the highest update ID.
    """
    deduped_updates = get_latest_records(
        get_valid_updates(match_updates), ["match_id", "changed_at"], ["last_update_id"]
    )
    change_log = running.over(
        deduped_updates.select("match_id", *TRACKED_COLUMNS, "changed_at", "deleted"),
        ["match_id"],
        ["changed_at"],
        step=running.row_number(),
        upserts=running.running_count_if(~F.col("deleted")),
    )
    snapshot = snapshot_to_updates(matches).withColumns(
        {"step": F.lit(0), "version_no": F.lit(1)}
    )
    snapshot_ids = matches.select(
        "match_id", F.lit(1).alias("exported_versions")
    ).distinct()
    revisions = lookup(
        change_log.filter(~F.col("deleted")), snapshot_ids, "match_id", "left"
    ).withColumn("version_no", F.zeroifnull("exported_versions") + F.col("upserts"))
    columns = [
        "match_id",
        "version_no",
        *TRACKED_COLUMNS,
        F.col("changed_at").alias("valid_from"),
    ]
    versions = snapshot.select(*columns, "step").unionByName(
        revisions.select(*columns, "step")
    )
    end_timestamps = change_log.selectExpr(
        "match_id", "step - 1 AS step", "changed_at AS valid_to"
    )
    return (
        versions.join(end_timestamps, ["match_id", "step"], "left")
        .drop("step")
        .withColumn("is_current", F.col("valid_to").isNull())
    )


def as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the version of each match that was valid at the given UTC timestamp."""
    as_of_ts = F.lit(timestamp.isoformat()).cast("timestamp_ntz")
    has_started = F.col("valid_from").isNull() | (F.col("valid_from") <= as_of_ts)
    return history.filter(
        has_started & (F.col("is_current") | (F.col("valid_to") > as_of_ts))
    )


def get_team_performance_as_of(
    history: DataFrame,
    tournaments: DataFrame,
    timestamp: datetime,
    rules: Rules = MENS_RULES,
) -> DataFrame:
    """Compute team performance as of the given UTC timestamp, counting each match once."""
    scoped_matches = in_scope(as_of(history, timestamp), tournaments, rules)
    return team_performance(conform_matches(scoped_matches, rules))
