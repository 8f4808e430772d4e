"""Tests for reading CSV files and deliveries. All malformed input is synthetic."""

import csv
import io
import random

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import bag, make_df, rows, table
from touchline.deliveries import files, records
from touchline.deliveries.refresh import QUARANTINE_TABLE, refresh_from_folder
from touchline.functions.csv_text import MISSING_VALUES, split_fields
from touchline.schemas import SCHEMAS
from touchline.sources import csv_records
from touchline.sources.csv_files import read_csv, write_csv
from touchline.sources.tables import read_table
from touchline.sources.warehouse import BRONZE, Warehouse
from touchline.streaming.ingest import CsvIngestStream

SINGLE_LINE_VALUES = [
    "a, b",
    'say "x", y',
    '"',
    "ends in \\",
    '\\"',
    " padded\t",
    "#1",
    "Düna",
    "y" * 30_000,
]
MULTILINE_VALUES = ["two\nlines", "two\r\nlines", '\n\n"\n', "lone\rreturn"]
SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "4096",
    "spark.sql.files.openCostInBytes": "0",
}


def as_csv(lines, line_end="\n"):
    buffer = io.StringIO(newline="")
    csv.writer(buffer, lineterminator=line_end).writerows(lines)
    return buffer.getvalue()


@pytest.fixture(params=[{}, SMALL_SPLITS_CONF], ids=["one split", "many splits"])
def splits(request, configure):
    configure(request.param)


def test_csv_round_trip_preserves_values(spark, tmp_path):
    notes = [
        *SINGLE_LINE_VALUES,
        *MULTILINE_VALUES,
        "ends in a return\r",
        "a,\0",
        None,
        "not applicable",
    ]
    players_df = table(
        spark, "players", [dict(given_name=note, notes=note) for note in notes]
    )
    write_csv(players_df, f"{tmp_path}/players.csv")
    result = read_csv(spark, f"{tmp_path}/players.csv", SCHEMAS["players"])
    assert result.dtypes == players_df.dtypes
    assert bag(rows(result)) == bag(rows(players_df))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "values",
    [SINGLE_LINE_VALUES, SINGLE_LINE_VALUES + MULTILINE_VALUES],
    ids=["plain", "breaks"],
)
def test_read_is_consistent_across_splits_and_line_endings(
    spark, tmp_path, splits, values, line_end
):
    expected = [(value, key_id) for key_id, value in enumerate(values * 2)]
    content = as_csv([("notes", "key_id"), (), *expected], line_end)
    (tmp_path / "players.csv").write_bytes(content.encode("utf-8-sig"))
    result = read_csv(spark, f"{tmp_path}/players.csv", SCHEMAS["players"])
    assert result.dtypes == [("notes", "string"), ("key_id", "bigint")]
    assert bag(rows(result)) == bag(expected)


def test_record_can_span_multiple_splits(spark, tmp_path, configure):
    configure(SMALL_SPLITS_CONF)
    record = '1,"' + "a line\n" * 5000 + '"'
    (tmp_path / "long.csv").write_text(f"a,b\n{record}\n2,x\n{record}")
    actual = rows(read_csv(spark, f"{tmp_path}/long.csv"))
    assert sorted(actual) == [(1, "a line\n" * 5000)] * 2 + [(2, "x")]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_quote_inside_unquoted_field_is_literal(spark, tmp_path, splits, line_end):
    notes = [
        "height 5'11\" tall" if key_id == 10 else "nothing" for key_id in range(1000)
    ]
    lines = ["key_id,notes", *(f"{key_id},{note}" for key_id, note in enumerate(notes))]
    (tmp_path / "t[1].csv").write_bytes(line_end.join(lines).encode())
    result = read_csv(spark, f"{tmp_path}/t[1].csv", SCHEMAS["players"])
    assert sorted(rows(result)) == list(enumerate(notes))


@pytest.mark.parametrize("split_bytes", [97, 20_000])
def test_quoting_edge_cases_match_pandas(spark, tmp_path, configure, split_bytes):
    configure(
        SMALL_SPLITS_CONF | {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    )
    fields = ["x", 'x"', 'x"y"', ' "x', '"x"y"', '","']
    fields += ['"\n"', '"""\r\n,""x"', '",\n\n"z', '"\n"""']
    rng = random.Random(0)
    count = 150 if split_bytes < 1000 else 5000
    lines = [f"{n},{rng.choice(fields)},{rng.choice(fields)}" for n in range(count)]
    content = "\n" * 200 + "".join(
        line + rng.choice(["\n", "\r\n"]) for line in ["n,a,b", *lines]
    )
    (tmp_path / "t.csv").write_bytes(content.encode())
    expected = list(pd.read_csv(tmp_path / "t.csv").itertuples(index=False, name=None))
    assert sorted(rows(read_csv(spark, f"{tmp_path}/t.csv"))) == expected

    chunks_df = files.split_into_chunks(make_df(spark, file_id=[1], content=[content]))
    actual = rows(chunks_df.select(F.explode(F.transform("records", split_fields))))
    assert sorted((int(n), a, b) for ((n, a, b),) in actual) == expected


def test_read_fails_on_unclosed_quote(spark, tmp_path, splits):
    (tmp_path / "t.csv").write_text('a,b\n1,"open\n' + "2,x\n" * 5000)
    with pytest.raises(ValueError, match="never closed"):
        read_csv(spark, f"{tmp_path}/t.csv")


def test_read_fails_when_quoted_field_exceeds_size_limit(
    spark, tmp_path, splits, monkeypatch
):
    monkeypatch.setattr(csv_records, "MAX_QUOTED_BYTES", 10_000)
    (tmp_path / "t.csv").write_text('a,b\n1,"open\n' + "2,x\n" * 5000)
    with pytest.raises(PySparkException, match="not closed within 10000 bytes"):
        read_csv(spark, f"{tmp_path}/t.csv")


def test_read_fails_on_extra_field(spark, tmp_path):
    (tmp_path / "t.csv").write_text("key_id,notes\n1,a,b\n")
    with pytest.raises(PySparkException, match="more fields than its header: 1,a,b"):
        read_csv(spark, f"{tmp_path}/t.csv", SCHEMAS["players"]).count()


def test_unknown_columns_are_kept_with_inferred_types(spark, tmp_path):
    lines = [("n", "x.y", "day", "player_id"), (1, 0.5, "2020-01-02", "007")]
    lines += [[token] * 4 for token in MISSING_VALUES]
    (tmp_path / "t.csv").write_text(as_csv(lines))
    actual = rows(read_csv(spark, f"{tmp_path}/t.csv", SCHEMAS["players"]))
    assert actual == [(1, 0.5, "2020-01-02", "007")] + [(None,) * 4] * len(
        MISSING_VALUES
    )


def test_read_fails_on_text_in_integer_column(spark, tmp_path):
    (tmp_path / "t.csv").write_text("key_id\ntwo\n")
    with pytest.raises(PySparkException, match="key_id in .* is not an integer: two"):
        rows(read_csv(spark, f"{tmp_path}/t.csv", SCHEMAS["players"]))


def test_records_are_parsed_using_their_file_header(spark):
    contents = [
        'notes,key_id,extra\r\n"a ""b"",\nc",1,x\r\nshort\r\n"NA",+2\r\nx,two,\r\nx,3,,',
        "key_id\n" + "4\n" * 2500,
    ]
    files_df = make_df(
        spark, file_id=[1, 2], file_name=["players.csv"] * 2, content=contents
    )
    validated_df = records.validate_records(files.split_into_chunks(files_df))
    assert bag(
        rows(records.parse_valid_records(validated_df, "players"), "key_id", "notes")
    ) == bag([(1, 'a "b",\nc'), (None, "short"), (2, None), *[(4, None)] * 2500])
    assert sorted(rows(records.rejected(validated_df))) == [
        (1, "players.csv", "bad_integer", "key_id", "two", "x,two,"),
        (1, "players.csv", "too_many_fields", None, None, "x,3,,"),
    ]


def test_folder_and_table_sources_produce_same_records(
    spark, tmp_path, folders, splits
):
    files_df = files.filter_required_files(
        read_table(spark, folders["awkward"], "csv_files")
    )
    files_df = files_df.withColumn(
        "delivery_id", F.concat(F.lit("no. +"), "delivery_id")
    )
    folder = str(tmp_path / "in box")
    files.unpack_files(files_df, folder)

    def collect_records(chunks_df):
        exploded_df = chunks_df.selectExpr(
            "delivery_id", "file_name", "to_json(header)", "explode(records)"
        )
        return bag(rows(exploded_df))

    folder_chunks_df = files.lines_to_chunks(files.read_folder_lines(spark, folder))
    assert collect_records(folder_chunks_df) == collect_records(
        files.split_into_chunks(files_df)
    )


def test_incomplete_deliveries_are_skipped_and_reported(spark, tmp_path):
    for delivery_id in (1, 2):
        (tmp_path / str(delivery_id)).mkdir()
        for name in files.REQUIRED_FILES:
            (tmp_path / str(delivery_id) / name).write_text(f"key_id\n{delivery_id}\n")
    (tmp_path / "1/matches.csv").write_text("key_id\n1\none\n")
    (tmp_path / "2/players.csv").write_text("\n")
    (tmp_path / "2/goals.csv").rename(tmp_path / "2/goals.txt")

    warehouse = Warehouse.temporary(spark)
    incomplete_df = refresh_from_folder(str(tmp_path), warehouse)
    assert sorted(rows(incomplete_df)) == [
        ("2", "goals.csv", "missing"),
        ("2", "players.csv", "empty"),
    ]
    assert rows(warehouse.read(BRONZE, "matches"), "key_id") == [(1,)]
    assert rows(warehouse.read(BRONZE, QUARANTINE_TABLE), "delivery_id", "record") == [
        ("1", "one")
    ]


@pytest.fixture
def untidy_folder(tmp_path):
    """Create four deliveries: two complete, one with a zero-byte file, one with only a misnamed file."""
    for key_id, delivery_id in enumerate(["d[1]", "d1", "blank"]):
        (tmp_path / "in" / delivery_id).mkdir(parents=True)
        for name in files.REQUIRED_FILES:
            (tmp_path / "in" / delivery_id / name).write_text(f"key_id\n{key_id}\n")
    (tmp_path / "in/d1/players.csv").write_text('key_id\n1\n"2\n3\n')
    (tmp_path / "in/blank/goals.csv").write_text("")
    (tmp_path / "in/stray").mkdir()
    (tmp_path / "in/stray/Matches.csv").write_text("key_id\n9\n")
    return str(tmp_path / "in")


def test_every_delivery_on_disk_is_loaded_once_or_reported(spark, untidy_folder):
    warehouse = Warehouse.temporary(spark)
    incomplete_df = refresh_from_folder(untidy_folder, warehouse)
    missing_files = [("stray", name, "missing") for name in files.REQUIRED_FILES]
    assert bag(rows(incomplete_df)) == bag(
        [("blank", "goals.csv", "empty"), *missing_files]
    )
    assert sorted(rows(warehouse.read(BRONZE, "matches"), "key_id")) == [(0,), (1,)]
    quarantined = rows(
        warehouse.read(BRONZE, QUARANTINE_TABLE), "delivery_id", "reason", "record"
    )
    assert quarantined == [("d1", "unclosed_quote", '"2\n3')]


def test_stream_counts_zero_byte_files(spark, untidy_folder, tmp_path, configure):
    configure({"spark.sql.streaming.fileSource.log.compactInterval": "2"})
    job = CsvIngestStream(spark, f"{tmp_path}/job")
    job.run(files.read_folder_lines(spark, untidy_folder, streaming=True))
    (tmp_path / "in/stray/goals.csv").touch()
    job.run(files.read_folder_lines(spark, untidy_folder, streaming=True))
    assert sorted(rows(job.read())) == [
        ("goals", 4, 2, 0),
        ("matches", 3, 3, 0),
        ("players", 3, 3, 1),
        ("tournaments", 3, 3, 0),
    ]
