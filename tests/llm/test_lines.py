import random
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import CONFLICTING_COLUMNS, documents, random_text, stored
from tests.support import bag, rows
from touchline.llm import lines, queries
from touchline.llm.patience import find_common_blocks

A, B, C, D, E = (random_text(seed, 12) for seed in "abcde")


def get_remaining_lines(spark, texts):
    docs = documents(spark, ["\n".join(text) for text in texts])
    result = lines.remove_common_blocks(docs).orderBy("doc_id")
    return [text.split("\n") if text else [] for (text,) in rows(result, "text")]


def test_patience_diff_prefers_unique_items_over_longest_match():
    assert find_common_blocks("u---", "---u") == [(0, 3, 1)]
    assert find_common_blocks("xab-cdy", "ab+cd") == [(1, 0, 2), (4, 3, 2)]
    assert find_common_blocks("xaay", "zaw") == [(1, 1, 1)]


@given(st.text("abcd", max_size=30), st.text("abcd", max_size=30))
def test_common_blocks_match_and_are_ordered(a, b):
    blocks = find_common_blocks(a, b)
    previous_end = (0, 0)
    assert bool(blocks) == bool(set(a) & set(b))
    for i, j, length in blocks:
        assert a[i : i + length] == b[j : j + length]
        assert i >= previous_end[0] and j >= previous_end[1]
        previous_end = i + length, j + length


def test_removes_aligned_blocks_from_later_document(spark):
    texts = [
        [A, "", B, C, "Thanks."],
        [D, A, "", f"  {B}\r", "own", "Thanks.", E],
        [E, "x", C],
    ]
    assert get_remaining_lines(spark, texts) == [
        texts[0],
        [D, "own", "Thanks.", E],
        ["x"],
    ]


def test_removes_reordered_duplicate_lines(spark):
    texts = [[A, B, C], [C, A, B], *([f"own {i}", C, B, A] for i in range(3))]
    assert get_remaining_lines(spark, texts) == [
        [A, B, C],
        [],
        ["own 0"],
        ["own 1"],
        ["own 2"],
    ]


def test_removes_block_whose_lines_first_appear_in_different_documents(spark):
    block = [f"short line number {i}" for i in range(4)]
    scattered = [[line, f"apart {i}"] for i, line in enumerate(block * 2)]
    earlier_docs = [
        *scattered[:4],
        ["first", *block],
        *scattered[4:],
        [A],
        [A, "Thanks."],
    ]
    actual = get_remaining_lines(
        spark, [*earlier_docs, ["second", *block], ["third", A, "Thanks."]]
    )
    assert actual == [*earlier_docs[:-1], ["Thanks."], ["second"], ["third"]]


def test_keeps_only_first_occurrence_of_frequent_lines_and_documents(spark):
    unrelated = [[random_text(i, 12), E] for i in range(40)]
    copies = [[A, B, f"copy {i}", C, D] for i in range(300)]
    actual = get_remaining_lines(spark, [*unrelated, *copies, *[["Hi."]] * 40])
    assert actual[:41] == [
        unrelated[0],
        *(text[:1] for text in unrelated[1:]),
        copies[0],
    ]
    assert actual[41:] == [[f"copy {i}"] for i in range(1, 300)] + [["Hi."]] + [[]] * 39


@pytest.mark.parametrize("holders", [9, 21, 79])
def test_removes_duplicate_block_regardless_of_document_frequency(spark, holders):
    texts = [[f"own {i}", A] for i in range(holders)]
    assert get_remaining_lines(spark, texts) == [
        texts[0],
        *(text[:1] for text in texts[1:]),
    ]


def brute_force(texts):
    """Yield deduplicated texts by comparing all pairs of documents, given as lists of lines."""
    doc_blocks = [
        {tuple(t[a:b]) for a, b in combinations(range(len(t) + 1), 2)} for t in texts
    ]
    for i, doc_lines in enumerate(texts):
        removed = (
            set(range(len(doc_lines)))
            if any(doc_lines) and doc_lines in texts[:i]
            else set()
        )
        for start, stop in combinations(range(len(doc_lines) + 1), 2):
            block = tuple(doc_lines[start:stop])
            if len("".join(block)) >= 50 and any(
                block in earlier for earlier in doc_blocks[:i]
            ):
                removed.update(range(start, stop))
        yield "\n".join(
            line for position, line in enumerate(doc_lines) if position not in removed
        )


def test_documents_sampled_from_small_line_pool_match_brute_force(spark):
    rng = random.Random(0)
    pool = ["", *(random_text(i, 1 + i % 15) for i in range(150))]
    weights = [1 / rank for rank in range(1, len(pool) + 1)]
    texts = [rng.choices(pool, weights, k=rng.randrange(1, 12)) for _ in range(200)]
    assert list(map("\n".join, get_remaining_lines(spark, texts))) == list(
        brute_force(texts)
    )


def test_deduplicates_very_long_document(spark):
    long_doc = [f"{i} {A}" for i in range(30_000)]
    edited_doc = [line if i % 100 else f"new {i}" for i, line in enumerate(long_doc)]
    assert get_remaining_lines(spark, [long_doc, edited_doc]) == [
        long_doc,
        edited_doc[::100],
    ]


@pytest.mark.parametrize("anthology_first", [True, False])
def test_document_overlapping_twenty_thousand_others(spark, anthology_first):
    source_docs = [[f"{i} {A}", f"{i} {B}", f"own {i}"] for i in range(20_000)]
    combined_doc = [line for doc in source_docs for line in doc[:2]]
    if anthology_first:
        assert get_remaining_lines(spark, [combined_doc, *source_docs]) == [
            combined_doc,
            *(doc[2:] for doc in source_docs),
        ]
    else:
        assert get_remaining_lines(spark, [*source_docs, combined_doc]) == [
            *source_docs,
            [],
        ]


def test_finds_blocks_of_short_lines_across_section_boundaries(spark):
    long_doc = [f"line {i:05d}" for i in range(6 * lines.SECTION_LINES)]
    edited_doc = [line if i % 6 else f"new {i}" for i, line in enumerate(long_doc)]
    prefix = [f"preface {i}" for i in range(333)]
    actual = get_remaining_lines(spark, [long_doc, prefix + edited_doc, long_doc])
    assert actual == [long_doc, prefix + edited_doc[::6], []]


def test_duplicate_ids_do_not_produce_cartesian_product(spark):
    texts = [(doc_id, f"{i} {A}\n{B}") for doc_id in (1, 2) for i in range(300)]
    blocks = rows(
        lines.find_duplicate_blocks(documents(spark, texts)),
        "earlier_id",
        "start",
        "stop",
    )
    assert sorted(blocks) == [(1, 0, 2)] * 300 + [(1, 1, 2)] * 299


def test_handles_nulls_blank_texts_and_duplicate_ids(spark):
    unchanged_rows = [
        (1, A),
        (1, A),
        (None, A),
        (2, None),
        (3, ""),
        (4, "\n \n"),
        (5, "\n \n"),
        (6, B),
    ]
    result = lines.remove_common_blocks(
        documents(spark, [*unchanged_rows, (6, A), (6, A)])
    )
    expected = [(*row, *CONFLICTING_COLUMNS, 0) for row in unchanged_rows] + [
        (6, "", *CONFLICTING_COLUMNS, 1)
    ] * 2
    assert bag(rows(result)) == bag(expected)
    assert rows(lines.remove_common_blocks(documents(spark, []))) == []


def test_removes_duplicates_and_keeps_first_occurrences_in_generated_corpus(
    spark, folders
):
    deduped_texts = dict(
        rows(queries.line_removal(spark, folders["sf0.01"]), "doc_id", "text")
    )
    seen_texts, seen_lines = set(), set()
    for row in sorted(
        stored(folders["sf0.01"], "documents"), key=lambda row: row["doc_id"]
    ):
        input_lines, output_lines = row["text"].split("\n"), deduped_texts.pop(
            row["doc_id"]
        ).split("\n")
        assert {line for line in input_lines if line.strip() not in seen_lines} <= set(
            output_lines
        )
        assert (
            output_lines == [""]
            if row["text"] in seen_texts
            else set(output_lines) <= {"", *input_lines}
        )
        seen_texts.add(row["text"])
        seen_lines.update(map(str.strip, input_lines))
    assert not deduped_texts
