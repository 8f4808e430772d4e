"""Tests for the CLI commands, run against a shared warehouse loaded from CSV files."""

import pytest

from tests.support import rows, select
from touchline.cli import main
from touchline.models.marts import MARTS
from touchline.plans.load import export_source_folder
from touchline.schemas import RAW_TABLES
from touchline.sources.tables import read_table, read_tables


@pytest.fixture(scope="module")
def places(spark, folders, tmp_path_factory):
    root = tmp_path_factory.mktemp("cli")
    data_dir = folders["sf0.001"]
    export_source_folder(read_tables(spark, data_dir, *RAW_TABLES), f"{root}/source")
    read_table(spark, data_dir, "goal_feed").write.parquet(f"{root}/feed")
    main(["refresh", f"{root}/source", f"{root}/target"])
    return {
        "data": data_dir,
        **{name: f"{root}/{name}" for name in ("source", "target", "feed")},
    }


def test_stream_succeeds_with_empty_input(places, tmp_path, capsys):
    (tmp_path / "inbox").mkdir()
    main(
        [
            "stream",
            f"{tmp_path}/inbox",
            places["target"],
            f"{tmp_path}/job",
            "--job",
            "goals",
        ]
    )
    assert capsys.readouterr().out == ""


def test_check_fails_on_duplicate_keys(places):
    with pytest.raises(SystemExit, match="unique fails on matches.match_id"):
        main(["check", places["target"]])
