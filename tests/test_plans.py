"""Tests for shuffles in query plans when automatic broadcast joins are disabled."""

import re

import pytest

from tests.support import get_executed_plan
from touchline.models import marts
from touchline.networks import queries as networks
from touchline.networks import ratings
from touchline.quality import queries as quality
from touchline.sources.tables import read_table


@pytest.fixture(autouse=True)
def without_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def shuffled_columns(df):
    """Return the input column names of all shuffle exchanges in the query plan."""
    plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return set(
        re.findall(r"(\w+)#", " ".join(re.findall(r"\) Exchange\nInput (.*)", plan)))
    )


@pytest.mark.parametrize("query", [quality.check_unique, quality.check_summary])
def test_constraint_checks_do_not_shuffle_payload_columns(spark, folders, query):
    shuffled = shuffled_columns(query(spark, folders["sf0.001"]))
    assert "goal_id" in shuffled
    assert shuffled.isdisjoint(
        {"notes", "family_name", "home_team_name", "tournament_name"}
    )


def test_win_rank_iterations_reuse_edge_exchange_and_do_not_shuffle_names(
    spark, folders, monkeypatch
):
    states = []

    def run_three_steps(initial_state, step, *_):
        states.append(step(step(step(initial_state))))
        return states[0]

    monkeypatch.setattr(ratings, "iterate", run_three_steps)
    networks.team_win_rank(spark, folders["awkward"])
    assert shuffled_columns(states[0]).isdisjoint(
        {"team_name", "opponent", "wins", "losses"}
    )
    assert get_executed_plan(states[0]).count("ReusedExchange") == 2


def test_host_mart_filters_to_hosts_before_aggregating(spark, folders):
    mart = marts.build_from_raw(
        marts.HOSTS_MART, lambda name: read_table(spark, folders["sf0.001"], name)
    )
    _, _, pre_aggregation_plan = get_executed_plan(mart).rpartition(
        "partial_sum(copies"
    )
    assert re.search(r"Filter .*>= first_host.*<= last_host", pre_aggregation_plan)
