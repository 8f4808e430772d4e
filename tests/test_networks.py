"""Tests for the network analyses against single-machine reference solutions."""

import numpy as np
import pytest

from tests.support import make_tournament, match, rows, select, write_tables
from touchline.networks import queries


@pytest.fixture(scope="module", params=["awkward", "shapes"])
def folder(request, folders, tmp_path_factory):
    """Provide the dirty dataset or a graph with a chain, a heavily repeated edge and isolated teams."""
    if request.param in folders:
        return folders[request.param]
    years = range(1990, 1997)
    chain_matches = [
        match("m", f"c{n + 1:02}", f"c{n:02}", 2, 0, f"t{1990 + n % 7}")
        for n in range(14)
    ]
    repeated_matches = [match("m", "x", "y", 3, 0, "t1990")] * 700 + [
        match("m", "y", "x", 1, 0, "t1996")
    ]
    extra_pairs = [
        ("b", "c00"),
        ("c02", "b"),
        ("alone", "alone"),
        ("unmet", None),
        (None, None),
    ]
    return write_tables(
        tmp_path_factory.mktemp("shapes"),
        tournaments=[
            make_tournament(f"t{year}", year=year, winner="c00") for year in years
        ],
        matches=chain_matches
        + repeated_matches
        + [match("m", *pair, 1, 0, "t1991") for pair in extra_pairs],
    )


def meetings(folder, columns, condition="true"):
    sql = f"SELECT team_name, opponent, {columns} FROM staged_sides WHERE home <> away"
    return select(folder, f"{sql} AND {condition}")


def test_champion_without_matches_has_zero_win_chain_distance(spark, tmp_path):
    folder = write_tables(
        tmp_path, tournaments=[make_tournament(winner="West Germany")]
    )
    assert rows(queries.win_chain_distance(spark, folder)) == [("Germany", 0, None)]
