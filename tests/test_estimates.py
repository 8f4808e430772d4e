"""Tests that approximate results stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import bag, make_tournament, match, rows, select, table
from touchline.estimates import queries, sketches
from touchline.operators.joins import union_all


@pytest.fixture(params=["awkward", "sf0.1"])
def folder(request, folders):
    return folders[request.param]


def test_approx_distinct_scorers_within_error_bound(spark, folder):
    exact = select(
        folder,
        """SELECT grain, period, count(*), count(DISTINCT player_id)
           FROM (SELECT player_id, unnest(['year', 'decade', 'total']) AS grain,
                        unnest([year, year // 10 * 10, NULL]) AS period
                 FROM goals JOIN staged_matches USING (match_id)
                 WHERE own_goal = 0 AND player_id IS NOT NULL AND year IS NOT NULL)
           GROUP BY ALL""",
    )
    approx = {
        row[:3]: row[3] for row in rows(queries.approx_distinct_scorers(spark, folder))
    }
    assert approx == pytest.approx({row[:3]: row[3] for row in exact}, rel=0.05, abs=2)


def test_approx_scorer_ages_within_rank_error_bound(spark, folder):
    exact = dict(
        select(
            folder,
            """SELECT year(match_date) // 10 * 10, list_sort(list(match_date - born))
               FROM goals JOIN latest_matches USING (match_id) JOIN latest_players USING (player_id)
               WHERE own_goal = 0 AND match_date - born IS NOT NULL
               GROUP BY 1""",
        )
    )
    approx = rows(queries.approx_scorer_ages(spark, folder))
    assert bag(row[:2] for row in approx) == bag(
        (key, len(ages)) for key, ages in exact.items()
    )
    for decade, count, *quantiles in approx:
        for probability, age in zip((0.1, 0.5, 0.9), quantiles):
            min_rank = bisect_left(exact[decade], age) + 1
            max_rank = bisect_right(exact[decade], age)
            tolerance = 0.01 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance


@pytest.mark.parametrize("tasks", [4, 600])
def test_finds_frequent_fixture_when_cardinality_exceeds_sketch_capacity(spark, tasks):
    pairings_df = spark.range(400_000, numPartitions=tasks).selectExpr(
        "'t' AS tournament_id",
        "'a\"' AS home_team_name",
        "CASE WHEN id % 1000 = 0 THEN 'often' WHEN id % 2100 = 1 THEN 'seldom' ELSE string(id) END"
        " AS away_team_name",
    )
    matches_df = union_all([table(spark, "matches", []), pairings_df])
    actual = rows(
        sketches.find_frequent_fixtures(
            matches_df, table(spark, "tournaments", [make_tournament()])
        )
    )
    assert actual == [('a"', "often", pytest.approx(400, abs=100), 400_000)]


def test_fixture_counts_include_every_duplicate_tournament_row(spark):
    matches = [match("m", "Borea", "Arden")] * 50_000 + [match("m", "Arden", "Corin")]
    tournaments_df = table(spark, "tournaments", [make_tournament()] * 50_000)
    actual = rows(
        sketches.find_frequent_fixtures(
            table(spark, "matches", matches), tournaments_df
        )
    )
    assert actual == [("Arden", "Borea", 50_000 * 50_000, 50_001 * 50_000)]
