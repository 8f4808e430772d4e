"""Tests for fuzzy name matching against a brute-force reference, and for validation output tables."""

import itertools
import random
import unicodedata
from collections import Counter

import pytest

from tests.support import (
    bag,
    find_connected_components,
    match,
    rows,
    select,
    table,
    within_one_edit,
)
from touchline.quality import names, queries, validation
from touchline.sources.tables import read_table, read_tables
from touchline.sources.warehouse import SILVER, Warehouse


def plain(name, padding=None):
    return unicodedata.normalize("NFC", name).lower().strip(padding)


def brute_force_suggestions(matches):
    counts = Counter(
        itertools.chain(*rows(matches, "home_team_name", "away_team_name"))
    )
    normalized_names = {name: plain(name, " ") for name in counts if name is not None}
    for name, normalized in normalized_names.items():
        candidates = [
            (
                int(normalized != normalized_names[candidate]),
                -counts[candidate],
                candidate,
            )
            for candidate in normalized_names
            if counts[candidate] >= 5 * counts[name]
            and within_one_edit(normalized, normalized_names[candidate])
        ]
        if candidates:
            edit_distance, negated_count, suggestion = min(candidates)
            yield name, counts[name], suggestion, -negated_count, edit_distance


def test_suggestions_match_brute_force_on_similar_names(spark):
    # The misspellings are synthetic.
    rng = random.Random(0)
    alphabet = ["a", "A", "b", " ", "é", "e\N{COMBINING ACUTE ACCENT}", "\t"]
    spellings = ["".join(rng.choices(alphabet, k=rng.randrange(4))) for _ in range(120)]
    spellings += ["long " * 400 + suffix for suffix in ("a", "b", "ab", "A")]
    counts = Counter({name: rng.choice([1, 1, 5, 25]) for name in spellings})
    matches = table(
        spark, "matches", [match("m", name, None) for name in counts.elements()]
    )
    expected = bag(brute_force_suggestions(matches))
    assert bag(rows(names.suggest_team_names(matches))) == expected
    assert {row[-1] for row in expected} == {0, 1}


def test_suggestions_match_brute_force_on_generated_data(spark, folders):
    expected = bag(
        brute_force_suggestions(read_table(spark, folders["sf0.01"], "matches"))
    )
    assert (
        bag(rows(queries.team_name_suggestions(spark, folders["sf0.01"])))
        == expected
        != bag([])
    )


@pytest.mark.parametrize("data", ["awkward", "sf0.001"])
def test_player_identity_clusters_match_brute_force(spark, folders, data):
    sql = "SELECT player_id, given_name, family_name, born::VARCHAR FROM latest_players"
    players = select(folders[data], sql)
    candidates = [
        (
            player_id,
            birth_date,
            {plain(given_name or "")} - {"", "not applicable"},
            plain(family_name),
        )
        for player_id, given_name, family_name, birth_date in players
        if family_name is not None and birth_date not in (None, "1900-01-01")
    ]
    edges = [
        (a[0], b[0])
        for a, b in itertools.combinations(candidates, 2)
        if a[1:3] == b[1:3] and within_one_edit(a[3], b[3])
    ]
    assert edges
    expected = find_connected_components([player[0] for player in players], edges)
    assert bag(rows(queries.player_identity_clusters(spark, folders[data]))) == bag(
        expected
    )


def test_validation_writes_each_distinct_record_intact_to_clean_or_quarantine(
    spark, folders
):
    tables = read_tables(spark, folders["awkward"], "matches", "tournaments")
    warehouse = Warehouse.temporary(spark)
    for _ in range(2):
        validation.validate(**tables, warehouse=warehouse)
    clean_df = warehouse.read(SILVER, validation.CLEAN_TABLE)
    quarantined_df = warehouse.read(SILVER, validation.QUARANTINE_TABLE).drop("verdict")
    assert bag(rows(clean_df) + rows(quarantined_df)) == bag(
        set(rows(tables["matches"]))
    )
    assert max(bag(rows(clean_df, "match_id")).values()) == 1
