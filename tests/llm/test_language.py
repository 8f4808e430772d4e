import zlib

import pytest
from pyspark.sql import functions as F

from tests.llm.support import CONFLICTING_COLUMNS, documents, stored, table
from tests.support import get_executed_plan, rows
from touchline.llm import language, queries

# Synthetic test sentences.
ENGLISH = "the quick brown foxes jumped over the lazy dogs while children watched them quietly"
GERMAN = "die schnellen braunen füchse sprangen über faule hunde während kinder ruhig zusahen"


def make_labelled_df(spark, records):
    return table(spark, records, lang="string", text="string")


@pytest.fixture(scope="module")
def dictionaries(spark):
    edge_cases = [
        (None, "unlabelled words"),
        ("en", None),
        ("xx", "12345"),
        ("en", ENGLISH),
    ]
    return language.train_dictionaries(
        make_labelled_df(spark, [("en", ENGLISH), ("de", GERMAN), *edge_cases])
    )


def predict_languages(spark, texts, dictionaries):
    result = language.identify_languages(documents(spark, texts), dictionaries)
    return rows(result.orderBy("doc_id"), "lang_pred", "rejected")


def test_predicts_language_of_held_out_documents(spark, folders):
    labels = {
        row["doc_id"]: row["lang"] for row in stored(folders["sf0.01"], "documents")
    }
    result = queries.document_languages(spark, folders["sf0.01"]).collect()
    assert sorted(row.doc_id for row in result) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in result
    )
    assert all(0 <= row.score <= 1 for row in result)
    held_out = [row for row in result if row.held_out]
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.98 * len(
        held_out
    )
    assert sum(row.rejected for row in held_out) <= 0.02 * len(held_out)


def test_training_skips_languages_without_words(dictionaries):
    assert set(dictionaries) == {"de", "en"}
    assert set(dictionaries["en"].decode().split()) == set(ENGLISH.split())


def test_sample_and_dictionary_sizes_are_bounded(spark):
    texts = [("en", "common " + "x" * length) for length in range(1, 200)]
    sampled = language.train_dictionaries(
        make_labelled_df(spark, texts), sample_documents=10
    )
    assert len(sampled["en"].split()) == 11
    truncated = language.train_dictionaries(
        make_labelled_df(spark, texts), dictionary_bytes=13
    )
    assert truncated == {"en": b" xx x common "}


def test_texts_without_letters_are_undetermined(spark, dictionaries):
    assert (
        predict_languages(spark, [None, "", " 12 !? "], dictionaries)
        == [("und", True)] * 3
    )


def test_identifies_language_from_single_known_word(spark, dictionaries):
    assert predict_languages(spark, ["Children.", "Kinder!"], dictionaries) == [
        ("en", False),
        ("de", False),
    ]


def test_tie_predicts_first_language_and_is_rejected(spark, dictionaries):
    assert predict_languages(spark, ["совсем другие слова"], dictionaries) == [
        ("de", True)
    ]


def test_prediction_uses_full_text_and_ignores_case(spark, dictionaries):
    texts = [
        f"{ENGLISH} " * 2_000 + f"{GERMAN} " * 10_000,
        ENGLISH.upper().replace(" ", "!! "),
    ]
    assert predict_languages(spark, texts, dictionaries) == [
        ("de", False),
        ("en", False),
    ]


def test_single_language_model_rejects_unknown_language(spark, dictionaries):
    english_only = {"en": dictionaries["en"]}
    assert predict_languages(spark, [ENGLISH, "совсем другие"], english_only) == [
        ("en", False),
        ("en", True),
    ]


def test_empty_training_data_produces_no_dictionaries(spark):
    assert language.train_dictionaries(make_labelled_df(spark, [])) == {}
    assert predict_languages(spark, [ENGLISH], {}) == [("und", True)]
    assert predict_languages(spark, [], {}) == []


def test_preserves_rows_and_columns_and_evaluates_udf_once(spark, dictionaries):
    docs = documents(spark, [(None, GERMAN), (1, GERMAN), (1, GERMAN)])
    result = language.identify_languages(
        docs.withColumn("score", F.lit("old")), dictionaries
    )
    assert result.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "score",
        "lang_pred",
        "rejected",
    ]
    assert rows(result, "lang_pred") == [("de",)] * 3
    assert (
        get_executed_plan(result.filter("NOT rejected")).count("ArrowEvalPython") == 1
    )
