from datetime import datetime

import pytest

from tests.support import bag, make_tournament, match, rows, table
from touchline.changes.history import as_of, build_version_history
from touchline.changes.match_table import MatchTable
from touchline.changes.team_mart import IncrementalTeamMart, build_change_report


def update(update_id, day, change_type, record):
    timestamps = dict.fromkeys(["changed_at", "received_at"], datetime(2026, 1, day))
    return dict(record, update_id=update_id, change_type=change_type, **timestamps)


SNAPSHOT_MATCHES = [
    match("m1", "Arden", "Borea", 1, 0),
    match("m2", "Arden", "Corin", 2, 2),
]
CORRECTION = update(
    1, 2, "upsert", match("m1", "Arden", "Borea", None, None, result="draw")
)
STALE_UPDATE = update(2, 3, "upsert", match("m2", "Arden", "Corin", 9, 9))
DELETION = update(3, 4, "delete", {"match_id": "m2"})
INSERTION = update(4, 5, "upsert", match("m3", "Elmet", "Borea", 3, None))
INVALID_UPDATE = update(5, 6, "purge", {"match_id": "m1"})
UPDATES = [CORRECTION, STALE_UPDATE, DELETION, INSERTION, INVALID_UPDATE]

EXPECTED_MART = [
    ("Arden", 1, 0, 1, 0, None, None, None),
    ("Borea", 2, 0, 1, 1, None, 3, None),
    ("Elmet", 1, 1, 0, 0, 3, None, None),
]


@pytest.fixture
def mart(spark, tmp_path):
    team_mart = IncrementalTeamMart(
        str(tmp_path), table(spark, "tournaments", [make_tournament()] * 2)
    )
    team_mart.start(table(spark, "matches", SNAPSHOT_MATCHES))
    return team_mart


def test_late_upsert_does_not_restore_deleted_match(spark, tmp_path):
    match_table = MatchTable(spark, str(tmp_path))
    match_table.start(table(spark, "matches", SNAPSHOT_MATCHES))
    for batch in ([DELETION, INVALID_UPDATE], [STALE_UPDATE], UPDATES):
        match_table.merge(table(spark, "match_updates", batch))
        assert ("m2",) not in rows(match_table.read(), "match_id")
    assert sorted(
        rows(match_table.read(), "match_id", "home_team_score", "last_update_id")
    ) == [
        ("m1", None, 1),
        ("m3", 3, 4),
    ]
    assert rows(match_table.read_quarantine(), "update_id", "reason") == [
        (5, "bad_change_type")
    ]


def test_mart_retracts_contributions_of_replaced_matches(spark, mart):
    batches = {"later": [DELETION, INSERTION], "earlier": [CORRECTION, STALE_UPDATE]}
    for name in ("later", "earlier", "later"):
        mart.apply(name, table(spark, "match_updates", batches[name]))
    assert mart.applied_batches() == set(batches)
    assert sorted(rows(mart.read())) == EXPECTED_MART


def test_next_batch_recovers_batch_interrupted_before_mart_update(spark, mart):
    mart.matches.merge(
        table(spark, "match_updates", [DELETION, INSERTION]), label="interrupted"
    )
    mart.apply("next", table(spark, "match_updates", [CORRECTION]))
    assert sorted(rows(mart.read())) == EXPECTED_MART


def test_applies_new_updates_for_already_processed_month(spark, mart):
    for updates in (UPDATES[:1], UPDATES):
        mart.apply_by_month(table(spark, "match_updates", updates))
    assert sorted(rows(mart.read())) == EXPECTED_MART


def test_change_report_lists_added_and_removed_teams(spark):
    report_df = build_change_report(
        table(spark, "matches", SNAPSHOT_MATCHES),
        table(spark, "match_updates", UPDATES),
        table(spark, "tournaments", [make_tournament()]),
    )
    assert sorted(rows(report_df)) == [
        ("Arden", "changed", -1, -1, -3, -2),
        ("Borea", "changed", 1, 0, 0, 2),
        ("Corin", "removed", -1, 0, -2, -2),
        ("Elmet", "added", 1, 1, 3, 0),
    ]


def test_history_reproduces_every_past_state(spark):
    updates_df = table(spark, "match_updates", UPDATES)
    history_df = build_version_history(
        table(spark, "matches", SNAPSHOT_MATCHES), updates_df
    )
    expected = {
        1: [("m1", 1), ("m2", 1)],
        2: [("m1", 2), ("m2", 1)],
        3: [("m1", 2), ("m2", 2)],
        4: [("m1", 2)],
        9: [("m1", 2), ("m3", 1)],
    }
    for day, versions in expected.items():
        snapshot_df = as_of(history_df, datetime(2026, 1, day))
        assert bag(rows(snapshot_df, "match_id", "version_no")) == bag(versions)
