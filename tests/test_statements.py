"""Check query results against their reference SQL in DuckDB, where a reference exists."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import bag, database, rows
from touchline.catalog import all_queries
from touchline.statements import has_statement, get_statement

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]
ORDER_DEPENDENT = [
    "group_standings",
    "team_streaks",
    "team_rolling_form",
    "scoring_record_progression",
    "team_milestone_goals",
    "running_score",
    "comeback_wins",
    "match_version_history",
    "feed_lateness",
]


def run(spark, name, folder):
    result = QUERIES[name](spark, folder)
    return result.columns, rows(result)


def assert_matches_reference_sql(name, folder, columns, actual_rows):
    with database(folder) as connection:
        expected = connection.sql(get_statement(name))
        assert columns == expected.columns
        assert bag(actual_rows) == bag(expected.fetchall())


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, since query planning dominates their runtime."""
    selected = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in selected
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            (name, data): pool.submit(run, spark, name, folders[data])
            for name, data in cases
        }


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(QUERIES_WITH_SQL)))
def test_queries_without_reference_sql_return_no_rows_for_empty_input(
    results, name, data
):
    assert results[name, data].result()[1] == []


@pytest.mark.parametrize("name", ORDER_DEPENDENT)
def test_matches_reference_sql_when_groups_span_partitions(
    spark, folders, configure, name
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_matches_reference_sql(
        name, folders["awkward"], *run(spark, name, folders["awkward"])
    )
