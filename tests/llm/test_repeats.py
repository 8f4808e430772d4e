import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import documents, random_text, stored
from tests.support import bag, rows
from touchline.llm import queries, repeats
from touchline.llm.suffix_array import find_maximal_repeats


def brute_force(records, window):
    """Yield the expected (doc_id, n_bytes, removed spans, kept bytes) by counting every window."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in records]
    counts = Counter(
        t[i : i + window] for _, t in texts for i in range(len(t) - window + 1)
    )
    for doc_id, text in texts:
        mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if counts[text[i : i + window]] > 1:
                mask[i : i + window] = b"x" * window
        spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        yield doc_id, len(text), spans, bytes(
            byte for byte, masked in zip(text, mask) if not masked
        )


def assert_matches_brute_force(spark, records, window, **options):
    result = repeats.remove_repeats(
        documents(spark, records), window, **options
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), bytes(r.kept))
        for r in result
    ]
    assert bag(actual) == bag(brute_force(records, window))


def test_repeat_removal_matches_brute_force_on_generated_corpus(spark, folders):
    records = [
        (row["doc_id"], row["text"]) for row in stored(folders["sf0.01"], "documents")
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force(records, 200)
    ]
    assert bag(rows(queries.repeat_removal(spark, folders["sf0.01"]))) == bag(expected)


@pytest.mark.parametrize("bucket_rows", [3, repeats.BUCKET_ROWS])
def test_dense_random_repeats_match_brute_force_across_bucket_sizes(spark, bucket_rows):
    rng = random.Random(0)
    texts = ["".join(rng.choices("aé", k=rng.randrange(120))) for _ in range(150)]
    assert_matches_brute_force(
        spark, list(enumerate(texts)), 24, bucket_rows=bucket_rows
    )


def test_edge_case_rows_and_window_length_boundary(spark):
    a = random_text("a", 60)
    b = random_text("b", 60)
    c = random_text("c", 80)
    long_text = random_text("long", 60_000)
    texts = [None, "", f"<{a[:200]}>", f"({a[:200]})", f"<{b[:199]}>", f"({b[:199]})"]
    texts += ["x" * 200, "y" * 201, "ab" * 40_000, c[:150], c[150:300], c[:300]]
    texts += [long_text, long_text[65_000:140_000] + "|" + long_text[-200:]]
    repeated = random_text("twice", 50)
    unique = random_text("lone", 50)
    edge_cases = [
        (50, repeated),
        (50, repeated),
        (50, unique),
        (None, repeated[:220] + "ü"),
    ]
    assert_matches_brute_force(spark, [*enumerate(texts), *edge_cases], 200)


def test_empty_table(spark):
    assert_matches_brute_force(spark, [], 200)


@pytest.mark.parametrize("bucket_rows", [1, repeats.BUCKET_ROWS])
def test_all_occurrences_of_a_passage_share_one_group(spark, bucket_rows):
    first = random_text("first", 300)
    second = random_text("second", 50)
    texts = [
        f"a{first}b",
        f"cc{first}d{second}e{first}",
        f"{second}f",
        random_text("clean", 100),
    ]
    groups = defaultdict(set)
    for row in repeats.find_repeat_groups(
        documents(spark, texts), bucket_rows=bucket_rows
    ).collect():
        groups[row.group_id].add((row.doc_id, row.start, row.length))
    expected = [
        {
            (i, m.start(), len(passage))
            for i in range(3)
            for m in re.finditer(passage, texts[i])
        }
        for passage in (second, first)
    ]
    assert sorted(groups.values(), key=len) == expected


SHORT_BYTES = st.text("ab", max_size=4).map(str.encode)


@given(
    st.lists(
        st.tuples(SHORT_BYTES, SHORT_BYTES, st.booleans()), min_size=1, max_size=8
    ),
    st.integers(1, 6),
)
def test_finds_every_maximal_repeat_exactly_once(entries, min_length):
    suffixes, left_contexts, repeated = zip(*sorted(entries))
    longest = {}
    for suffix, left_context in zip(suffixes, left_contexts):
        for right_len, left_len in product(
            range(len(suffix) + 1), range(len(left_context) + 1)
        ):
            members = tuple(
                i
                for i in range(len(entries))
                if suffixes[i].startswith(suffix[:right_len])
                and left_contexts[i].startswith(left_context[:left_len])
            )
            if left_len + right_len >= min_length and (
                len(members) > 1 or repeated[members[0]]
            ):
                longest[members] = max(
                    longest.get(members, (0, 0)), (left_len, left_len + right_len)
                )
    actual = find_maximal_repeats(suffixes, left_contexts, repeated, min_length)
    assert sorted((tuple(sorted(r.members)), r[:2]) for r in actual) == sorted(
        longest.items()
    )
