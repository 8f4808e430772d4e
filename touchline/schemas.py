"""Schemas of the input tables.

Any column may be null or invalid, and natural keys may be duplicated. The only assumption is that
rows with the same surrogate key (the first column of each table) are exact duplicates.
"""

from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = LongType()
TIME = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_MATCH_FIELDS = dict(
    tournament_id=TEXT,
    match_id=TEXT,
    match_date=TEXT,
    stage_name=TEXT,
    group_name=TEXT,
    home_team_id=TEXT,
    home_team_name=TEXT,
    home_team_code=TEXT,
    away_team_id=TEXT,
    away_team_name=TEXT,
    away_team_code=TEXT,
    home_team_score=INTEGER,
    away_team_score=INTEGER,
    result=TEXT,
    extra_time=INTEGER,
    penalty_shootout=INTEGER,
)

MATCH_COLUMNS = tuple(_MATCH_FIELDS)

RAW_TABLES = ("tournaments", "matches", "players", "goals")

SCHEMAS = {
    "tournaments": _schema(
        key_id=INTEGER,
        tournament_id=TEXT,
        tournament_name=TEXT,
        year=INTEGER,
        start_date=TEXT,
        end_date=TEXT,
        host_country=TEXT,
        winner=TEXT,
        host_won=INTEGER,
        count_teams=INTEGER,
        group_stage=INTEGER,
        second_group_stage=INTEGER,
        final_round=INTEGER,
        round_of_16=INTEGER,
        quarter_finals=INTEGER,
        semi_finals=INTEGER,
        third_place_match=INTEGER,
        final=INTEGER,
    ),
    "matches": _schema(key_id=INTEGER, **_MATCH_FIELDS),
    "players": _schema(
        key_id=INTEGER,
        player_id=TEXT,
        given_name=TEXT,
        family_name=TEXT,
        birth_date=TEXT,
        notes=TEXT,
    ),
    "goals": _schema(
        key_id=INTEGER,
        goal_id=TEXT,
        match_id=TEXT,
        player_id=TEXT,
        given_name=TEXT,
        family_name=TEXT,
        player_team_id=TEXT,
        player_team_name=TEXT,
        minute_regulation=INTEGER,
        minute_stoppage=INTEGER,
        own_goal=INTEGER,
        penalty=INTEGER,
    ),
    "team_aliases": _schema(alias_id=INTEGER, former_name=TEXT, successor_name=TEXT),
    "match_updates": _schema(
        update_id=INTEGER,
        change_type=TEXT,
        changed_at=TIME,
        received_at=TIME,
        **_MATCH_FIELDS
    ),
    "goal_feed": _schema(
        message_id=INTEGER,
        kind=TEXT,
        goal_id=TEXT,
        match_id=TEXT,
        side=TEXT,
        player_id=TEXT,
        event_time=TIME,
        received_at=TIME,
    ),
    "csv_files": _schema(
        file_id=INTEGER,
        delivery_id=INTEGER,
        file_name=TEXT,
        received_at=TIME,
        content=TEXT,
    ),
}
