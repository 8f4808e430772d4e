"""Validate raw matches and split them into clean and quarantine tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.dates import parse_iso_date
from touchline.functions.teams import AWAY_WIN, DRAW, HOME_WIN, RESULTS
from touchline.operators.actions import cached, run_concurrently
from touchline.operators.joins import lookup, union_all
from touchline.operators.versions import get_latest_records
from touchline.sources.warehouse import SILVER, Warehouse

CLEAN_TABLE = "matches_clean"
QUARANTINE_TABLE = "matches_quarantine"
OK = "ok"


def _first_failed_check(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first check that evaluates to false or null, or null if all pass."""
    errors = [
        F.when(~condition.eqNullSafe(True), name) for name, condition in checks.items()
    ]
    return F.coalesce(*errors)


def _find_id_errors(matches: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Return the `id_fault` of each failing `key_id`. The joins shuffle ids, not full records."""
    ids = matches.select("key_id", "match_id", "tournament_id")
    latest_keys = ids.groupBy("match_id").agg(F.max("key_id").alias("newest_key_id"))
    editions = tournaments.select(
        "tournament_id", F.lit(True).alias("known")
    ).distinct()
    id_error = _first_failed_check(
        {
            "missing_id": F.col("match_id").isNotNull(),
            "superseded": F.col("key_id") == F.col("newest_key_id"),
            "unknown_tournament": F.col("known"),
        }
    )
    joined = lookup(
        lookup(ids, latest_keys, "match_id", "left"), editions, "tournament_id", "left"
    )
    return joined.select("key_id", id_error.alias("id_fault")).dropna().distinct()


def _first_failed_value_check() -> Column:
    home = F.col("home_team_score")
    away = F.col("away_team_score")
    result = F.col("result")
    expected_result = (
        F.when(home > away, HOME_WIN).when(home < away, AWAY_WIN).otherwise(DRAW)
    )
    is_shootout = (home == away) & (F.col("penalty_shootout") == 1)
    return _first_failed_check(
        {
            "bad_date": parse_iso_date("match_date").isNotNull(),
            "bad_team": F.col("home_team_name") != F.col("away_team_name"),
            "bad_score": (home >= 0) & (away >= 0),
            "bad_result": result.isin(*RESULTS),
            "result_conflict": (result == expected_result) | is_shootout,
        }
    )


def with_verdicts(matches: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Deduplicate records and add a `verdict`: the first failed check, or `ok`.

    At most one record per match is `ok`.
    """
    verdict = F.coalesce("id_fault", _first_failed_value_check(), F.lit(OK)).alias(
        "verdict"
    )
    records = get_latest_records(matches, ["key_id"]).join(
        _find_id_errors(matches, tournaments), "key_id", "left"
    )
    return records.select(*matches.columns, verdict)


def validate(
    matches: DataFrame, tournaments: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite the silver clean and quarantine tables, and return each record's `verdict`."""
    with cached(with_verdicts(matches, tournaments)) as validated:
        is_valid = F.col("verdict") == OK
        tables = {
            CLEAN_TABLE: validated.filter(is_valid).drop("verdict"),
            QUARANTINE_TABLE: validated.filter(~is_valid),
        }
        writes = {
            name: partial(warehouse.replace, SILVER, name, tables[name])
            for name in tables
        }
        run_concurrently(warehouse.spark, writes)
    stored = union_all(warehouse.read(SILVER, name) for name in tables)
    return stored.select(
        "key_id", "match_id", F.coalesce("verdict", F.lit(OK)).alias("verdict")
    )
