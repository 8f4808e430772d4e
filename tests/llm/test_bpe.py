import hashlib
import itertools
import json
import os
import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents, stored, table
from tests.support import bag, get_executed_plan, rows
from touchline.llm import queries
from touchline.llm.automaton import TokenAutomaton
from touchline.llm.bpe import Tokenizer
from touchline.llm.presplit import PreTokenizer

WITH_WORD_ENDS = "word_bpe_49k.json"
WITH_SPACES = "byte_bpe_50k.json"

# Synthetic fragments that exercise edge cases in the pre-tokenization rules.
FRAGMENTS = [*"'sdtlre aA1!\n\t\0\x1c\x85\xa0İΣé😀", "e\u0301", "ll", "ve"]
FRAGMENTS += ["<|endoftext|>", "<|", "  "]


def get_tokenizer_path(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=[WITH_WORD_ENDS, WITH_SPACES])
def pair(request):
    """Load this library's tokenizer and the `tokenizers` reference from the same file."""
    return Tokenizer.from_file(request.param), tokenizers.Tokenizer.from_file(
        str(get_tokenizer_path(request.param))
    )


def assert_same_ids(pair, texts):
    tokenizer, reference = pair
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    actual = tokenizer.encode_texts(texts, PreTokenizer(tokenizer.rules)).to_pylist()
    assert [
        text for text, a, b in zip(texts, actual, expected, strict=True) if a != b
    ] == []


def apply_merges_sequentially(word, merges):
    for left, right, merged in merges:
        result = []
        for token in word:
            if result and (result[-1], token) == (left, right):
                result[-1] = merged
            else:
                result.append(token)
        word = result
    return list(word)


@pytest.mark.parametrize("seed", range(20))
def test_automaton_paths_are_unique_and_match_sequential_merges(seed):
    rng = random.Random(seed)
    merges = [
        (rng.randrange(new_id), rng.randrange(min(new_id, 5)), new_id)
        for new_id in range(2, 14)
    ]
    automaton = TokenAutomaton(14, merges)
    words = [word for n in range(1, 9) for word in itertools.product((0, 1), repeat=n)]
    labels, offsets = automaton.paths(
        np.concatenate(words), np.cumsum([0, *map(len, words)])
    )
    paths = [labels[start:stop].tolist() for start, stop in itertools.pairwise(offsets)]
    assert paths == [apply_merges_sequentially(word, merges) for word in words]

    token_to_word = {
        path[0]: word for path, word in zip(paths, words) if len(path) == 1
    }
    for a, b in itertools.product(token_to_word, repeat=2):
        is_unmerged = apply_merges_sequentially(
            token_to_word[a] + token_to_word[b], merges
        ) == [a, b]
        assert automaton.has_arcs(a, b) == is_unmerged


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1)
)
def test_edge_case_texts_match_reference_ids(pair, texts):
    assert_same_ids(pair, texts)


def test_first_two_unicode_planes_match_reference_ids(pair):
    chars = [chr(code) for code in range(0x20000) if not 0xD800 <= code < 0xE000]
    texts = [
        "".join(f"a{c}1{c}!" for c in chars[i : i + 64])
        for i in range(0, len(chars), 64)
    ]
    assert_same_ids(pair, texts)


def test_very_long_words_match_reference_ids(pair):
    rng = random.Random(0)
    assert_same_ids(
        pair, ["a" * 50_001, "=" * 9_999, "".join(rng.choices("abcde", k=50_000))]
    )


def test_column_encode_and_decode_match_reference(spark, pair):
    tokenizer, reference = pair
    texts = [
        None,
        "",
        " ",
        "It's <|endoftext|> Ünïcode 😀",
        "same",
        "same",
        "long text " * 300_000,
    ]
    ids_df = documents(spark, texts).select(
        "doc_id", tokenizer.encode("text").alias("ids")
    )
    actual = sorted(rows(ids_df.withColumn("decoded", tokenizer.decode("ids"))))
    for text, (_, encoded, decoded) in zip(texts, actual, strict=True):
        assert encoded == reference.encode(text or "", add_special_tokens=False).ids
        assert decoded == reference.decode(encoded, skip_special_tokens=False)
        assert decoded == (text or "") or not tokenizer.rules.keeps_spaces
    assert rows(documents(spark, []).select(tokenizer.encode("text"))) == []


def test_unknown_ids_are_skipped(spark, pair):
    tokenizer, reference = pair
    ids_df = table(
        spark, [(None,), ([300, None, -1, 999_999, 127],)], ids=pa.list_(pa.int32())
    )
    assert sorted(rows(ids_df.select(tokenizer.decode("ids")))) == [
        ("",),
        (reference.decode([300, 127]),),
    ]


def test_generated_corpus_digests_match_reference_without_shuffle(spark, folders):
    reference = tokenizers.Tokenizer.from_file(str(get_tokenizer_path(WITH_WORD_ENDS)))
    expected = []
    for row in stored(folders["sf0.01"], "documents"):
        ids = reference.encode(row["text"], add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, False).encode(),
        )
        digests = [hashlib.sha256(payload).hexdigest() for payload in payloads]
        expected.append((row["doc_id"], len(ids), *digests))
    result = queries.token_digests(spark, folders["sf0.01"])
    assert bag(rows(result)) == bag(expected)
    assert "Exchange" not in get_executed_plan(result)


def test_rejects_unsupported_tokenizer_files():
    definition = json.loads(
        get_tokenizer_path(WITH_WORD_ENDS).read_text(encoding="utf-8")
    )
    with pytest.raises(ValueError, match="normalizer"):
        Tokenizer(definition | {"normalizer": {"type": "NFKC"}})
    with pytest.raises(ValueError, match="made twice"):
        TokenAutomaton(3, [(0, 1, 2), (1, 0, 2)])
