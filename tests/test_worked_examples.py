"""Check queries on a small dataset against manually calculated results.

The data is synthetic. Edition t2 and goal g5 are duplicated, match m2 has two versions, and
several IDs are null or reference missing records.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest

from tests.support import bag, make_tournament, match, write_tables
from touchline.catalog import all_queries

A = "Arden"
B = "Borea"
G = "Germany"
WEST = "West Germany"
EAST = "East Germany"
TEAM_IDS = {A: "A", B: "B", WEST: "G", EAST: "G", None: None}


def make_played_match(
    match_id, tournament_id, match_date, stage, home, score, away, **fields
):
    team_ids = dict(home_team_id=TEAM_IDS[home], away_team_id=TEAM_IDS[away])
    details = dict(match_date=match_date, stage_name=stage, **team_ids, **fields)
    return match(match_id, home, away, *score, tournament_id, **details)


def goal(goal_id, match_id, player_id, team, minute, own_goal=0, **fields):
    scorer = dict(
        player_id=player_id, player_team_id=TEAM_IDS[team], player_team_name=team
    )
    details = dict(minute_regulation=minute, own_goal=own_goal, **fields)
    return dict(goal_id=goal_id, match_id=match_id, **scorer, **details)


def make_message(message_id, delay_seconds):
    received_at = datetime(2024, 1, 1, 12)
    event_time = (
        None
        if delay_seconds is None
        else received_at - timedelta(seconds=delay_seconds)
    )
    return dict(message_id=message_id, received_at=received_at, event_time=event_time)


SHOOTOUT = dict(result="home team win", extra_time=1, penalty_shootout=1)
RENAMINGS = [
    (WEST, "Old"),
    (WEST, "Mid"),
    (EAST, "Mid"),
    (EAST, None),
    ("Mid", G),
    (A, B),
    (B, A),
]
PLAYER_NAMES = [
    ("pa", "Ash"),
    ("pb", "Birch"),
    ("pb", "Beech"),
    ("pg", "Gum"),
    ("pn", None),
]

TABLES = dict(
    tournaments=[
        make_tournament("t1", year=1990, host_country=WEST, winner=WEST),
        make_tournament("t2", year=1994, host_country=A, winner=A),
        make_tournament("t2", year=1994, host_country=A, winner=A),
        make_tournament("t3", year=2002, host_country="Arden, Borea", winner=G),
        make_tournament(
            "w", "Women's Cup", 1991, host_country=B, winner=B, count_teams=2
        ),
        make_tournament("t4", year=2014, winner=EAST),
    ],
    matches=[
        make_played_match("m1", "t1", "1990-06-01", "group stage", WEST, (2, 1), A),
        make_played_match("m2", "t1", "1990-06-05", "group stage", A, (0, 5), B),
        make_played_match("m2", "t1", "1990-06-05", "group stage", A, (1, 2), B),
        make_played_match(
            "m3", "t1", "1990-06-10", "final", WEST, (1, 1), B, **SHOOTOUT
        ),
        make_played_match(
            "m4", "t2", "1994-06-01", "final", A, (0, 1), EAST, extra_time=1
        ),
        make_played_match(
            "m5", "t2", "unknown", "semi-finals", A, (3, None), None, result="abandoned"
        ),
        make_played_match("m6", "w", "1991-06-01", "final", B, (1, 0), A),
        make_played_match("m7", "gone", "2000-06-01", None, A, (0, 0), B),
    ],
    goals=[
        goal("g1", "m1", "pa", A, 10),
        goal("g2", "m1", "pg", WEST, 45, minute_stoppage=2, penalty=1),
        goal("g3", "m1", "pa", A, None, own_goal=1),
        goal("g4", "m2", "pb", B, 20),
        goal("g5", "m2", "pb", B, 20),
        goal("g5", "m2", "pb", B, 20),
        goal("g6", "m2", "pa", A, 90),
        goal("g7", "m4", "pg", EAST, 100),
        goal("g8", "m3", None, WEST, 30),
        goal("g9", "m3", "px", B, 60, own_goal=2),
        goal("g10", "m6", "pb", B, 5),
        goal("g11", "nowhere", "pa", A, 1),
    ],
    players=[
        dict(player_id=player_id, family_name=name) for player_id, name in PLAYER_NAMES
    ],
    team_aliases=[dict(former_name=old, successor_name=new) for old, new in RENAMINGS],
    goal_feed=[
        make_message(1, 0),
        make_message(2, 60),
        make_message(2, 60),
        make_message(3, 3600.5),
        make_message(4, None),
    ],
)

EXPECTED_BY_STAGE = {
    "group stage": (3, 1, 0, 2, 0, 11 / 3),
    "final": (3, 1, 0, 2, 1, 4 / 3),
    "semi-finals": (2, 0, 0, 0, 0, None),
}

RAW_SIZES = [
    (
        name,
        "wc_raw",
        len(rows),
        sum(len(v) for r in rows for v in r.values() if isinstance(v, str)),
    )
    for name, rows in TABLES.items()
    if name not in ("team_aliases", "goal_feed")
]

# Query name -> (columns to compare, expected rows, optional filter).
EXPECTED = {
    "head_to_head": (
        "team_name opponent matches_played wins draws losses goals_for goals_against",
        [(G, A, 3, 3, 0, 0, 4, 1), (A, G, 3, 0, 0, 3, 1, 4), (A, B, 2, 0, 0, 2, 1, 7)]
        + [
            (B, A, 2, 2, 0, 0, 7, 1),
            (G, B, 1, 1, 0, 0, 1, 1),
            (B, G, 1, 0, 0, 1, 1, 1),
        ],
    ),
    "host_advantage": (
        "team_name host_matches host_win_rate host_margin"
        " visitor_matches visitor_win_rate visitor_margin",
        [(G, 2, 1.0, 0.5, 2, 1.0, 1.0), (A, 2, 0.0, -1.0, 3, 0.0, -7 / 3)],
    ),
    "all_time_table_by_year": (
        "year standing team_name matches_played goals_for",
        [(1990, 1, B, 3, 8), (1990, 2, G, 2, 3), (1990, 3, A, 3, 2)]
        + [(1994, 1, A, 7, 8), (1994, 2, B, 3, 8), (1994, 3, G, 4, 5)],
    ),
    "title_gaps": (
        "country titles title_years first_year last_year longest_gap gap_ended",
        [(G, 3, 3, 1990, 2014, 12, 2002), (A, 2, 1, 1994, 1994, None, None)],
    ),
    "stage_reached": (
        "team_name editions finals semi_finals quarter_finals round_of_16 earlier",
        [(G, 2, 2, 0, 0, 0, 0), (A, 2, 1, 0, 0, 0, 1), (B, 1, 1, 0, 0, 0, 0)],
    ),
    "team_streaks": (
        "team_name matches_played longest_winning longest_unbeaten longest_losing current_unbeaten",
        [(G, 3, 3, 3, 0, 3), (A, 3, 0, 0, 3, 0), (B, 2, 1, 1, 1, 0)],
    ),
    "team_rolling_form": (
        "team_name match_id match_no form_wins form_goals wins_before rest_days",
        [
            (G, "m1", 1, 0, 0, 0, None),
            (G, "m3", 2, 1, 2, 1, 9),
            (G, "m4", 3, 2, 3, 2, 1452),
        ]
        + [
            (A, "m1", 1, 0, 0, 0, None),
            (A, "m2", 2, 0, 1, 0, 4),
            (A, "m4", 3, 0, 2, 0, 1457),
        ]
        + [(B, "m2", 1, 0, 0, 0, None), (B, "m3", 2, 1, 2, 1, 5)],
    ),
    "team_close_finishes": (
        "team_name ended_in_extra_time won_in_extra_time shootouts shootouts_won",
        [(G, 1, 1, 1, 1), (B, 0, 0, 1, 0), (A, 1, 0, 0, 0)],
    ),
    "group_standings": (
        "group_name team_name matches_played points goals_for goals_against standing",
        [(None, G, 1, 3, 2, 1, 1), (None, B, 1, 3, 2, 1, 1), (None, A, 2, 0, 2, 4, 3)],
    ),
    "edition_summary": (
        "tournament_id matches teams goals extra_time_matches shootouts"
        " goals_per_match biggest_margin",
        [("t1", 4, 3, 13, 1, 1, 3.25, 5), ("t2", 2, 2, 4, 1, 0, 1.0, 1)]
        + [(edition_id, 0, 0, 0, 0, 0, None, None) for edition_id in ("t3", "t4")],
    ),
    "scoring_cube": (
        "grain decade stage_name matches home_wins draws away_wins shootouts goals_per_match",
        [
            ("decade_stage", 1990, stage, *metrics)
            for stage, metrics in EXPECTED_BY_STAGE.items()
        ]
        + [
            ("stage", None, stage, *metrics)
            for stage, metrics in EXPECTED_BY_STAGE.items()
        ]
        + [
            ("decade", 1990, None, 8, 2, 0, 4, 1, 2.5),
            ("total", None, None, 8, 2, 0, 4, 1, 2.5),
        ],
    ),
    "edition_top_scorers": (
        "tournament_id player_id goals_scored penalties shared_by",
        [("t1", "pa", 2, 0, 2), ("t1", "pb", 2, 0, 2), ("t2", "pg", 1, 0, 1)],
    ),
    "team_top_scorers": (
        "team_name standing player_id goals_scored team_goals goal_share",
        [(A, 1, "pa", 2, 2, 1.0), (B, 1, "pb", 2, 2, 1.0), (G, 1, "pg", 2, 3, 2 / 3)],
    ),
    "player_careers": (
        "player_id family_name goals_scored penalties own_goals scoring_editions hat_tricks"
        " first_goal_date last_goal_date",
        [
            ("pa", "Ash", 2, 0, 1, 1, 0, date(1990, 6, 1), date(1990, 6, 5)),
            ("pb", "Beech", 3, 0, 0, 2, 0, date(1990, 6, 5), date(1991, 6, 1)),
            ("pg", "Gum", 2, 1, 0, 2, 0, date(1990, 6, 1), date(1994, 6, 1)),
            ("pn", None, 0, 0, 0, 0, 0, None, None),
        ],
    ),
    "scoring_record_progression": (
        "record_date player_id record_goals previous_record",
        [(date(1990, 6, 1), player, 1, 0) for player in ("pa", "pg")]
        + [(date(1990, 6, 5), player, 2, 1) for player in ("pa", "pb")],
    ),
    "team_milestone_goals": (
        "team_name goal_no goal_id match_id player_id",
        [(A, 1, "g1", "m1", "pa"), (G, 1, "g2", "m1", "pg"), (B, 1, "g4", "m2", "pb")],
    ),
    "running_score": (
        "goal_id goal_no side home_goals away_goals",
        [("g1", 1, "away", 0, 1), ("g2", 2, "home", 1, 1), ("g3", 3, "home", 2, 1)]
        + [("g4", 1, "away", 0, 1), ("g5", 2, "away", 0, 2), ("g6", 3, "home", 1, 2)]
        + [("g7", 1, "away", 0, 1), ("g8", 1, "home", 1, 0), ("g10", 1, "home", 1, 0)],
    ),
    "comeback_wins": (
        "match_id winner max_deficit winner_score loser_score",
        [("m1", G, 1, 2, 1)],
    ),
    "goal_timing": (
        "decade up_to_minute goals in_stoppage_time penalties own_goals share_of_decade",
        [(1990, 15, 2, 0, 0, 0, 2 / 9), (1990, 30, 3, 0, 0, 0, 3 / 9)]
        + [(1990, 45, 1, 1, 1, 0, 1 / 9)]
        + [(1990, minute, 1, 0, 0, 0, 1 / 9) for minute in (60, 90, 105)],
    ),
    "staging_row_accounting": (
        "table_name fate raw_rows output_rows",
        [
            ("matches", "kept", 6, 8),
            ("matches", "orphan", 1, 0),
            ("matches", "out_of_scope", 1, 0),
        ]
        + [
            ("goals", reason, 1, 0)
            for reason in ("orphan", "out_of_scope", "own_goal", "bad_flag")
        ]
        + [("goals", "kept", 8, 13)],
    ),
    "score_goal_reconciliation": (
        "match_id home_team_score away_team_score home_goals away_goals unassigned_goals",
        [("m3", 1, 1, 1, 0, 1), ("m5", 3, None, 0, 0, 0)],
    ),
    "winner_final_audit": (
        "tournament_id declared_winner finals final_winner status",
        [
            ("t1", G, 1, G, "agrees"),
            ("t2", A, 1, G, "differs"),
            ("w", B, 1, B, "agrees"),
        ]
        + [(edition_id, G, 0, None, "no_final") for edition_id in ("t3", "t4")],
    ),
    "split_scorer_audit": (
        "player_id scorer_rows goals_scored goals_elsewhere",
        [("pg", 2, 3, 1)],
    ),
    "check_not_null": (
        "table_name column_name row_count null_rows",
        [("matches", "away_team_name", 8, 1), ("goals", "player_id", 12, 1)],
        "NOT passed",
    ),
    "check_unique": (
        "table_name id_value row_count versions latest_key_id",
        [("tournaments", "t2", 2, 1, 3), ("matches", "m2", 2, 2, 3)]
        + [("players", "pb", 2, 2, 3), ("goals", "g5", 2, 1, 6)],
    ),
    "check_relationships": (
        "table_name column_name missing_id orphan_rows",
        [("matches", "tournament_id", "gone", 1), ("goals", "match_id", "nowhere", 1)]
        + [("goals", "player_id", "px", 1)],
    ),
    "check_summary": (
        "test column_name failing_rows",
        [("not_null", column, 1) for column in ("away_team_name", "player_id")]
        + [
            ("unique", f"{entity}_id", 2)
            for entity in ("tournament", "match", "player", "goal")
        ]
        + [
            ("relationship", f"{entity}_id", 1)
            for entity in ("tournament", "match", "player")
        ],
    ),
    "column_profile": (
        "column_name row_count null_rows distinct_values min_value max_value top_value top_rows",
        [
            ("family_name", 5, 1, 4, "Ash", "Gum", "Ash", 1),
            ("family_name", 12, 12, 0, None, None, None, 0),
            ("minute_regulation", 12, 1, 9, "1", "100", "20", 3),
        ],
        "column_name IN ('family_name', 'minute_regulation')",
    ),
    "feed_lateness": (
        "allowed_seconds messages late_messages",
        [
            (0, 3, 2),
            (60, 3, 1),
            (600, 3, 1),
            (3600, 3, 1),
            (86400, 3, 0),
            (604800, 3, 0),
        ],
    ),
    "team_performance_aliased": (
        "team_name matches_played wins losses goals_for goals_against goal_difference names_merged",
        [(G, 4, 4, 0, 5, 2, 3, 2), (A, 7, 0, 5, 8, 11, -3, 1), (B, 3, 2, 1, 8, 2, 6, 1)]
        + [(None, 2, 0, 0, None, 6, None, 0)],
    ),
    "team_performance_as_of": (
        "team_name matches_played wins draws losses goals_for goals_against goal_difference",
        [(G, 3, 3, 0, 0, 4, 2, 2), (A, 4, 0, 0, 3, 5, 5, 0), (B, 2, 1, 0, 1, 3, 2, 1)]
        + [(None, 1, 0, 0, 0, None, 3, None)],
    ),
    "gated_build": (
        "object_name outcome row_count control_total",
        [
            (name, "duplicate", 1, None)
            for name in ("tournaments", "matches", "players", "goals")
        ]
        + [("tournaments", "kept", 5, None), ("players", "kept", 4, None)]
        + [("matches", "kept", 5, None), ("matches", "null_key", 1, None)]
        + [("matches", "orphan", 1, None), ("goals", "orphan", 2, None)]
        + [("goals", "kept", 8, None), ("goals", "null_key", 1, None)]
        + [
            ("mart_winners", "published", 4, 0),
            ("mart_host_performance", "published", 2, 3),
        ]
        + [
            ("mart_team_performance", "published", 3, 9),
            ("mart_top_scorers", "published", 4, 6),
        ],
    ),
}


@pytest.fixture(scope="module")
def answers(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), **TABLES)
    queries = all_queries()

    def run_query(name):
        columns, _, *conditions = EXPECTED[name]
        result = queries[name](spark, data_dir).filter(
            conditions[0] if conditions else "true"
        )
        return result.select(*columns.split()).collect()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in reversed(EXPECTED)}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(answers, name):
    assert bag(answers[name].result()) == bag(EXPECTED[name][1])
