"""Tests for batch job guarantees: execution order, failure handling and idempotency."""

import math
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.support import bag, make_tournament, match, rows, select, table
from touchline.models.marts import (
    HOSTS_MART,
    MARTS,
    SCORERS_MART,
    TEAMS_MART,
    WINNERS_MART,
)
from touchline.models.staging import Rules, stage_matches
from touchline.plans import build, gate
from touchline.plans.backfill import MatchesByYear
from touchline.plans.load import load, store_raw_tables
from touchline.plans.refresh import refresh
from touchline.plans.sample import sample_tournament_ids, write_sample
from touchline.quality.constraints import KeyTestsFailed
from touchline.schemas import RAW_TABLES, SCHEMAS
from touchline.sources.tables import read_tables
from touchline.sources.warehouse import BRONZE, GOLD, SILVER, Warehouse


@pytest.fixture
def raw(spark, folders):
    return read_tables(spark, folders["awkward"], *RAW_TABLES)


class FailingDataFrame:
    @property
    def write(self):
        raise OSError("made-up failure")


def inject_team_mart_failure(patch):
    model, inputs = build.TABLES[TEAMS_MART]

    def build_failing_mart(matches):
        return model(matches).selectExpr("*", "int(raise_error('lost')) AS failure")

    patch.setitem(build.TABLES, TEAMS_MART, (build_failing_mart, inputs))


def test_missing_file_fails_load_before_any_write(spark, tmp_path):
    for name in RAW_TABLES[:-1]:
        (tmp_path / f"{name}.csv").write_text("key_id\n1\n")
    with pytest.raises(FileNotFoundError, match="goals.csv"):
        refresh(str(tmp_path), Warehouse(spark, str(tmp_path / "target")))
    assert not (tmp_path / "target").exists()


def test_load_overwrites_schema_and_data(spark, tmp_path):
    warehouse = Warehouse.temporary(spark)
    (tmp_path / "players.csv").write_text("key_id,notes\n1,a\n2,b\n3,c\n")
    load(str(tmp_path), warehouse, ["players"])
    (tmp_path / "players.csv").write_text(
        "given_name,key_id\nZoë,1\nNA,\n", encoding="utf-8"
    )
    for _ in range(2):
        report = load(str(tmp_path), warehouse, ["players"], run_id="second")
        assert rows(report) == [("players", "players.csv", 2, 2, 2, 3)]
        assert rows(warehouse.read(BRONZE, "players")) == [("Zoë", 1), (None, None)]


def test_view_failure_skips_downstream_marts(spark, raw):
    warehouse = Warehouse.temporary(spark)
    with pytest.raises(PySparkException, match="result"):
        refresh({**raw, "matches": raw["matches"].drop("result")}, warehouse)
    assert not any(
        warehouse.has(GOLD, mart) for mart in (HOSTS_MART, TEAMS_MART, SCORERS_MART)
    )


def test_reusing_completed_run_id_loads_new_rows(spark, tmp_path):
    warehouse = Warehouse.temporary(spark)
    for name in RAW_TABLES:
        (tmp_path / f"{name}.csv").write_text(
            ",".join(SCHEMAS[name].names) + "\n1,t,Cup\n"
        )
    for count in (1, 3):
        (tmp_path / "matches.csv").write_text(
            ",".join(SCHEMAS["matches"].names) + "\n1,t" * count
        )
        refresh(str(tmp_path), warehouse, run_id="2026-03-01")
        assert rows(warehouse.read(GOLD, TEAMS_MART), "matches_played") == [
            (2 * count,)
        ]


def test_failed_run_is_not_resumed_when_rules_change(spark, raw, monkeypatch):
    warehouse = Warehouse.temporary(spark)
    store_raw_tables(
        {**raw, "tournaments": table(spark, "tournaments", [make_tournament()])},
        warehouse,
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setitem(build.TABLES, HOSTS_MART, (lambda *_: FailingDataFrame(), ()))
        build.build(warehouse, run_id="nightly", threads=1)
    assert warehouse.read(GOLD, WINNERS_MART).count() == 1
    build.build(warehouse, rules=Rules("women"), run_id="nightly")
    assert warehouse.read(GOLD, WINNERS_MART).count() == 0


def test_gate_stores_each_row_once_and_does_not_publish_on_failure(
    spark, raw, monkeypatch
):
    warehouse = Warehouse.temporary(spark)
    store_raw_tables(raw, warehouse)
    gate.gated_build(warehouse)
    clean_tables = {
        name: warehouse.read(SILVER, f"clean_{name}") for name in RAW_TABLES
    }
    for name in RAW_TABLES:
        quarantined_df = warehouse.read(SILVER, f"quarantined_{name}").drop("outcome")
        assert bag(rows(clean_tables[name]) + rows(quarantined_df)) == bag(
            rows(raw[name])
        )
        assert set(
            rows(gate.judge(name, clean_tables[name], clean_tables), "outcome")
        ) == {("kept",)}

    published_files = warehouse.read(GOLD, WINNERS_MART).inputFiles()
    monkeypatch.setattr(
        gate, "judge", lambda _, raw_df, __: raw_df.selectExpr("*", "'kept' AS outcome")
    )
    with pytest.raises(KeyTestsFailed):
        gate.gated_build(warehouse)
    assert warehouse.read(GOLD, WINNERS_MART).inputFiles() == published_files


def test_backfill_overwrites_only_target_partitions_even_without_new_rows(
    spark, tmp_path
):
    years = {"old": 2019, "new": 2020, "gone": 2021, "undated": None}
    tournaments = table(
        spark,
        "tournaments",
        [make_tournament(t, year=year) for t, year in years.items()],
    )

    def make_staged_matches(score, tournament_ids):
        matches = table(
            spark, "matches", [match(t, "A", "B", score, 0, t) for t in tournament_ids]
        )
        return stage_matches(matches, tournaments, with_year=True)

    def get_non_target_mtimes():
        paths = [
            path
            for path in Path(matches_by_year.path).glob("*/*")
            if "year=202" not in str(path)
        ]
        return {path: path.stat().st_mtime_ns for path in paths}

    matches_by_year = MatchesByYear(spark, f"{tmp_path}/years")
    matches_by_year.create(make_staged_matches(1, years))
    mtimes_before = get_non_target_mtimes()
    for _ in range(2):
        matches_by_year.backfill(
            make_staged_matches(5, ["old", "new", "undated"]), from_year=2020, load_no=2
        )
        actual = rows(matches_by_year.summary(), "year", "goals", "load_no")
        assert bag(actual) == bag([(2019, 1, 1), (None, 1, 1), (2020, 5, 2)])
    assert get_non_target_mtimes() == mtimes_before != {}


@pytest.mark.parametrize("count", [1, 4, 500])
def test_sampling_selects_ten_percent_regardless_of_order_and_duplicates(spark, count):
    tournaments = [make_tournament(f"t{number}") for number in range(count)] + [
        make_tournament(None)
    ]
    sampled_ids = rows(sample_tournament_ids(table(spark, "tournaments", tournaments)))
    assert len(sampled_ids) == max(1, math.floor(count / 10 + 0.5))
    assert bag(
        rows(sample_tournament_ids(table(spark, "tournaments", tournaments[::-1] * 2)))
    ) == bag(sampled_ids)


def test_sample_contains_each_row_of_sampled_tournaments_once(spark, raw, tmp_path):
    report = rows(write_sample(raw, str(tmp_path), share=0.2))
    source_rows = {name: df.collect() for name, df in raw.items()}

    def get_related_rows(tournament_ids):
        tournaments = [
            row
            for row in source_rows["tournaments"]
            if row.tournament_id in tournament_ids
        ]
        matches = [
            row for row in source_rows["matches"] if row.tournament_id in tournament_ids
        ]
        match_ids = {row.match_id for row in matches} - {None}
        goals = [row for row in source_rows["goals"] if row.match_id in match_ids]
        scorer_ids = {row.player_id for row in goals} - {None}
        return (
            tournaments,
            matches,
            goals,
            [r for r in source_rows["players"] if r.player_id in scorer_ids],
        )

    sampled_ids = {row[0] for row in report}
    assert len(sampled_ids) > 1
    assert bag(report) == bag(
        (sampled_id, *map(len, get_related_rows({sampled_id})))
        for sampled_id in sampled_ids
    )
    sample_tables = read_tables(
        spark, str(tmp_path), "tournaments", "matches", "goals", "players"
    )
    assert [bag(rows(df)) for df in sample_tables.values()] == list(
        map(bag, get_related_rows(sampled_ids))
    )
