"""Tests for marts and reports on a small dataset with hand-computed expected results."""

from functools import partial

import pytest

from tests.support import (
    bag,
    make_tournament,
    get_executed_plan,
    match,
    rows,
    write_tables,
)
from touchline.models import marts, queries, staging
from touchline.plans.build import VIEWS, build
from touchline.plans.load import attach_raw_tables
from touchline.sources.tables import read_table
from touchline.sources.warehouse import GOLD, SILVER, Warehouse


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    tournaments = [
        ("t1", "Cup for Men", 1901, "West Germany", "West Germany"),
        ("t2", "Cup for WOMEN", 1902, "Arden", "Arden"),
        ("t3", "Cup for Men", 1903, "Arden, Borea", "Arden"),
        ("t4", "Cup for Men", 1904, "Borea", "Germany"),
        ("t5", None, 1905, "Arden", "Arden"),
        ("t6", "Cup for Men", None, "Corin", "Elmet"),
    ]
    matches = [
        match("m1", "West Germany", "East Germany", 0, 1, "t1"),
        match("m2", "Arden", "West Germany", 1, 3, "t1"),
        match("m3", "Arden", "Borea", 5, 0, "t2"),
        match("m4", "Arden", "Borea", 2, 2, "t3"),
        match("m5", "Arden", "Germany", 1, 1, "t3", result="home team win"),
        match("m6", "Borea", "Germany", 0, 2, "t4"),
        match("m7", "Arden", "Borea", None, None, "t4", result=None),
        match("m8", "Elmet", "Arden", 1, 0, "t6"),
        match("m9", "Arden", "Borea", 1, 0, "unknown"),
    ]
    goals = [
        ("m1", "p1", "Ada", "Kern", "East Germany", 0),
        *[("m2", "p2", "Bo", "Lind", "West Germany", 0)] * 2,
        *[("m6", "p2", "Bo", "Lind", "Germany", 0)] * 2,
        *[(m, "p3", "not applicable", "Nilo", "Arden", 0) for m in ("m2", "m4", "m4")],
        *[
            ("m5", "p3", "not applicable", "Nilo", "Arden", own_goal)
            for own_goal in (1, None)
        ],
        ("m3", "p4", "Cy", "Moor", "Arden", 0),
        ("m8", "p5", None, "Orlo", "Elmet", 0),
        ("unknown", "p1", "Ada", "Kern", "East Germany", 0),
    ]
    goal_columns = (
        "match_id",
        "player_id",
        "given_name",
        "family_name",
        "player_team_name",
        "own_goal",
    )
    return write_tables(
        tmp_path_factory.mktemp("example"),
        tournaments=[
            make_tournament(*row[:3], host_country=row[3], winner=row[4])
            for row in tournaments
        ],
        matches=matches,
        goals=[dict(zip(goal_columns, goal)) for goal in goals],
    )


def test_winners_are_sorted_by_year_with_nulls_last(spark, example):
    assert rows(
        queries.mart_winners(spark, example), "year", "host_country", "winner"
    ) == [
        (1901, "Germany", "Germany"),
        (1903, "Arden, Borea", "Arden"),
        (1904, "Borea", "Germany"),
        (None, "Corin", "Elmet"),
    ]


def test_host_mart_counts_self_matches_once_and_excludes_cohosts(spark, example):
    assert rows(queries.mart_host_performance(spark, example)) == [
        (1901, "Germany", "YES", 2, 3, 2),
        (1904, "Borea", "no", 2, 0, 2),
    ]
    cohosts_df = queries.host_performance_cohosts(spark, example).filter("co_hosted")
    assert sorted(rows(cohosts_df)) == [
        ("t3", "Arden", 1903, True, "YES", 2, 3, 3),
        ("t3", "Borea", 1903, True, "no", 1, 2, 2),
    ]


def test_team_performance_uses_result_label(spark, example):
    assert rows(queries.mart_team_performance(spark, example)) == [
        ("Germany", 5, 3, 0, 2, 7, 3, 4),
        ("Arden", 5, 1, 1, 2, 4, 7, -3),
        ("Borea", 3, 0, 1, 1, 2, 4, -2),
        ("Elmet", 1, 1, 0, 0, 1, 0, 1),
    ]


def test_top_scorers_preserve_raw_team_names(spark, example):
    assert rows(queries.mart_top_scorers(spark, example)) == [
        ("p3", "not applicable", "Nilo", "Arden", 3),
        ("p2", "Bo", "Lind", "Germany", 2),
        ("p2", "Bo", "Lind", "West Germany", 2),
        ("p1", "Ada", "Kern", "East Germany", 1),
        ("p5", None, "Orlo", "Elmet", 1),
    ]


def test_scope_and_aliases_are_configurable(spark, example):
    warehouse = Warehouse.temporary(spark)
    attach_raw_tables(warehouse, example)
    build(warehouse, [marts.TEAMS_MART], staging.Rules("women", {"Arden": "New Arden"}))
    actual = rows(warehouse.read(GOLD, marts.TEAMS_MART), "team_name", "goals_for")
    assert sorted(actual) == [("Borea", 0), ("New Arden", 5)]
    with pytest.raises(ValueError, match="scope"):
        staging.Rules("juniors")


def test_staging_views_match_staging_functions(spark, folders):
    read = partial(read_table, spark, folders["awkward"])
    expected = {
        "stg_tournaments": staging.stage_tournaments(read("tournaments")),
        "stg_matches": staging.stage_matches(read("matches"), read("tournaments")),
        "stg_goals": staging.stage_goals(
            read("goals"), read("matches"), read("tournaments")
        ),
        "stg_players": staging.stage_players(read("players")),
    }
    warehouse = Warehouse.temporary(spark)
    attach_raw_tables(warehouse, folders["awkward"])
    build(warehouse, list(VIEWS))
    for name, expected_df in expected.items():
        assert warehouse.read(SILVER, name).dtypes == expected_df.dtypes
        assert bag(rows(warehouse.read(SILVER, name))) == bag(rows(expected_df))


def test_team_performance_totals_reconcile(spark, folders):
    totals = (
        queries.mart_team_performance(spark, folders["awkward"]).groupBy().sum().first()
    )
    matches_played, wins, _, losses, goals_for, goals_against, _ = totals
    assert (wins, goals_for) == (losses, goals_against)
    assert matches_played == 2 * queries.stg_matches(spark, folders["awkward"]).count()


def test_marts_scan_once_with_column_pruning_and_predicate_pushdown(
    spark, example, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    read = partial(read_table, spark, example)
    teams_plan = get_executed_plan(marts.build_from_raw(marts.TEAMS_MART, read))
    assert teams_plan.count("matches.parquet") == 1
    assert "match_date" not in teams_plan
    scorers_plan = get_executed_plan(marts.build_from_raw(marts.SCORERS_MART, read))
    assert "EqualTo(own_goal,0)" in scorers_plan
    assert "TakeOrderedAndProject" in scorers_plan
