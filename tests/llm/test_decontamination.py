import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    replace_words,
    random_text,
    stored,
    table,
    split_words,
)
from tests.support import bag, rows
from touchline.llm import decontamination, queries
from touchline.llm.decontamination import (
    OverlapConfig,
    decontaminate,
    flag_contaminated,
)
from touchline.operators.joins import lookup


def benchmark(spark, items):
    return table(spark, items, item_id="int64", text="string")


def get_contamination_flags(spark, texts, items):
    result = flag_contaminated(documents(spark, texts), benchmark(spark, items))
    return [flag for (flag,) in rows(result.orderBy("doc_id"), "contaminated")]


def has_overlap(text, item):
    """Return whether any 13-word window, in any alignment, has at least 11 matching words."""
    matches = np.pad(
        np.equal.outer(np.array(split_words(text)), np.array(split_words(item))), 13
    )
    match_counts = sum(matches[i : i - 13, i : i - 13].astype(int) for i in range(13))
    return match_counts.max() >= 11


def test_flags_exactly_the_injected_items_in_generated_corpus(spark, folders):
    data_dir = folders["sf0.01"]
    items = [
        " ".join(split_words(item["text"])) for item in stored(data_dir, "benchmark")
    ]
    texts = {
        row["doc_id"]: " ".join(split_words(row["text"]))
        for row in stored(data_dir, "documents")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    result = queries.contaminated_documents(spark, data_dir)
    assert any(expected.values())
    assert bag(rows(result, "doc_id", "contaminated")) == bag(expected.items())


def test_matching_tolerates_two_substitutions_but_not_three(spark):
    item = random_text("item", 13)
    edits = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [f"before {replace_words(item, *positions)} after" for positions in edits]
    assert get_contamination_flags(spark, texts, [(1, item)]) == [
        len(positions) == 2 for positions in edits
    ]


@pytest.mark.parametrize("filter_words", [1, 1 << 22])
def test_random_overlaps_match_brute_force_for_any_filter_size(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_WORDS", filter_words)
    rng = random.Random(1)
    items = [
        (i, random_text(f"item{i}", rng.randrange(11, 30), vocabulary=3))
        for i in range(8)
    ]
    texts = [random_text(i, rng.randrange(1, 60), vocabulary=3) for i in range(200)]
    expected = [any(has_overlap(text, item) for _, item in items) for text in texts]
    assert 20 < sum(expected) < 180
    assert get_contamination_flags(spark, texts, items) == expected


def test_short_items_require_full_match_and_matches_never_span_documents(spark):
    short = random_text("short", 8)
    tiny = random_text("tiny", 4)
    long = random_text("long", 20).split()
    items = [(1, short), (2, tiny), (3, " ".join(long)), (4, None), (5, "")]
    texts = [f"x {short.upper()}!", replace_words(short, 7), tiny]
    texts += [" ".join(long[:10]), " ".join(long[10:])]
    assert (
        get_contamination_flags(spark, [*texts, None, ""], items)
        == [True] + [False] * 6
    )


def test_reports_match_position_at_end_of_long_text(spark):
    item = random_text("item", 20)
    result = flag_contaminated(
        documents(spark, [f"{random_text('long', 200_000)} {item}"]),
        benchmark(spark, [(7, item), (7, item), (3, item), (None, item)]),
    )
    assert rows(result) == [(0, True, 3, 14 + 11 + 10, 200_000, 200_019)]


def test_preserves_clean_rows_and_their_columns(spark):
    item = random_text("item", 20)
    clean_rows = [(1, "fine"), (1, "fine"), (None, None)]
    docs = documents(spark, [*clean_rows, (1, item), (None, item)])
    clean_df = decontaminate(docs, benchmark(spark, [(None, item)]))
    assert bag(rows(clean_df)) == bag(
        (*row, *CONFLICTING_COLUMNS) for row in clean_rows
    )


def test_empty_tables(spark):
    assert get_contamination_flags(spark, [random_text(1, 30)], []) == [False]
    assert get_contamination_flags(spark, [], [(1, random_text(1, 30))]) == []


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        OverlapConfig(masks=("1111111",))


@pytest.mark.parametrize("crowd", [0, 1])
def test_seed_widening_does_not_change_results(spark, monkeypatch, crowd):
    items = [(i, random_text(f"item{i}", 7 + i, vocabulary=3)) for i in range(20)]
    texts = [random_text(i, 1 + i % 60, vocabulary=3) for i in range(200)]
    inputs = documents(spark, [*texts, None, ""]), benchmark(spark, items)
    expected = rows(flag_contaminated(*inputs))
    assert 20 < sum(row[1] for row in expected) < 180
    monkeypatch.setattr(decontamination, "_CROWD", crowd)
    assert bag(rows(flag_contaminated(*inputs))) == bag(expected)


def test_join_fanout_is_bounded_for_templated_items(spark, monkeypatch):
    template = random_text("template", 9)
    key_counts = []
    items = [
        (i, f"{template} {random_text(i, 12).replace('w', 'item')}")
        for i in range(1000)
    ]
    texts = [f"{template} {random_text(i, 12)}" for i in range(1000)]

    def lookup_spy(hits, benchmark_seeds, key):
        key_counts.extend(
            count for _, count in rows(benchmark_seeds.groupBy(key).count())
        )
        return lookup(hits, benchmark_seeds, key)

    monkeypatch.setattr(decontamination, "lookup", lookup_spy)
    contaminated_text = replace_words(" ".join(items[500][1].split()[:13]), 9, 10)
    assert get_contamination_flags(spark, [*texts, contaminated_text], items) == [
        False
    ] * 1000 + [True]
    assert max(key_counts) < 10
