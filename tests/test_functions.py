import csv
import io
import sys
import unicodedata
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import make_df, rows
from touchline.functions import csv_text
from touchline.functions.dates import decade, parse_iso_date
from touchline.functions.teams import canonical_team, parse_hosts
from touchline.functions.text import WHITE_SPACE, folded, strip, strip_sql


def assert_maps(spark, expression, expected):
    result_df = make_df(spark, x=list(expected)).select("x", expression)
    assert dict(rows(result_df)) == expected


def test_canonical_team_replaces_only_exact_matches(spark):
    unchanged = [
        "west germany",
        " West Germany",
        "West Germany, Arden",
        "Germany",
        None,
    ]
    aliases = {"West Germany": "Germany", "East Germany": "Germany"}
    assert_maps(
        spark, canonical_team("x"), {name: name for name in unchanged} | aliases
    )


def test_aliases_support_quotes_and_backslashes(spark):
    aliases = {"Côte d'Or": "a\\b", "' OR '": "{c}"}
    assert_maps(spark, canonical_team("x", aliases), aliases)
    assert_maps(spark, canonical_team("x", {}), {"West Germany": "West Germany"})


def test_parse_hosts_splits_normalizes_and_deduplicates(spark):
    assert_maps(
        spark,
        parse_hosts("x"),
        {"A , West Germany,Germany": ["A", "Germany"], None: None},
    )


def test_parse_iso_date_requires_valid_date_in_exact_format(spark):
    invalid = [
        "1999-02-30",
        "1999",
        "1999-7-4",
        " 2000-01-01",
        "2000-01-01\n",
        "0000-01-01",
        None,
    ]
    assert_maps(
        spark,
        parse_iso_date("x"),
        dict.fromkeys(invalid) | {"2000-02-29": date(2000, 2, 29)},
    )


def test_decade_rounds_down(spark):
    assert_maps(
        spark, decade(F.col("x")), {1999: 1990, 2000: 2000, -5: -10, None: None}
    )


def test_strip_removes_all_unicode_whitespace(spark):
    spaces = {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
    assert set(WHITE_SPACE) == spaces - set("\x1c\x1d\x1e\x1f")
    for expression in (strip("x"), F.expr(strip_sql("x"))):
        assert_maps(
            spark, expression, {f"{WHITE_SPACE}a b{WHITE_SPACE}": "a b", "\t": ""}
        )


def test_folded_normalizes_to_nfc_and_lowercases(spark):
    texts = ["PLAIN", "E\N{COMBINING ACUTE ACCENT}ire", "ÉIRE", "\N{ANGSTROM SIGN}", ""]
    expected = {text: unicodedata.normalize("NFC", text).lower() for text in texts}
    assert_maps(spark, folded(F.col("x")), expected | {None: None})


def test_integer_parsing_accepts_only_signed_digits_in_bigint_range(spark):
    valid = {"+7": 7, "-0": 0, "007": 7, str(-(2**63)): -(2**63)}
    invalid = [" 1", "1\n", "1.0", "1e3", "٣", "+", "", str(2**63)]
    assert_maps(
        spark, F.expr(csv_text.integer_sql("x")), valid | dict.fromkeys(invalid)
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        (["1", "NA", "-2"], "bigint"),
        (["1", "2.", ".5", "1E-3", str(2**63)], "double"),
        (["", "null"], "double"),
        (["1", "2020-01-02"], "string"),
        (["."], "string"),
    ],
)
def test_type_inference(spark, values, expected):
    assert (
        make_df(spark, x=values).agg(csv_text.inferred_type("x")).first()[0] == expected
    )


@settings(max_examples=25, deadline=None, database=None)
@given(
    records=st.lists(
        st.lists(st.text(',"\n \\aé'), min_size=1, max_size=4), max_size=5
    ),
    line_end=st.sampled_from(["\n", "\r\n"]),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_split_round_trips_csv_writer_output(spark, records, line_end, quoting):
    buffer = io.StringIO(newline="")
    csv.writer(buffer, lineterminator=line_end, quoting=quoting).writerows(records)
    split_expr = F.transform(csv_text.split_records("x"), csv_text.split_fields)
    assert_maps(spark, split_expr, {buffer.getvalue(): records})


def test_split_preserves_very_long_quoted_field(spark):
    value = 'a,"b"\n' * 100_000
    split_expr = F.transform(csv_text.split_records("x"), csv_text.split_fields)
    assert_maps(
        spark, split_expr, {'1,"' + value.replace('"', '""') + '"\r\n': [["1", value]]}
    )
