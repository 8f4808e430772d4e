import random
from itertools import combinations

import pytest

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    replace_words,
    random_text,
    stored,
    split_words,
)
from tests.support import bag, find_connected_components, rows
from touchline.llm import jaccard, queries
from touchline.llm.minhash import Banding


def brute_force(texts):
    """Compute (doc_id, class_id, class_size, n_links) rows by comparing all document pairs."""
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(text) or [(text or "",)]
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        }
    edges = []
    for a, b in combinations(shingles, 2):
        num_shared = len(shingles[a] & shingles[b])
        if 5 * num_shared >= 4 * (len(shingles[a]) + len(shingles[b]) - num_shared):
            edges.append((a, b))
    degrees = bag((node,) for edge in edges for node in edge)
    return [
        (*row, degrees[row[:1]]) for row in find_connected_components(shingles, edges)
    ]


def test_generated_corpus_matches_brute_force(spark, folders):
    texts = {
        row["doc_id"]: row["text"] for row in stored(folders["sf0.01"], "documents")
    }
    assert bag(rows(queries.similar_documents(spark, folders["sf0.01"]))) == bag(
        brute_force(texts)
    )


@pytest.mark.parametrize("block_rows", [16, 4096])
def test_large_cluster_matches_brute_force_for_any_tile_size(spark, block_rows):
    rng = random.Random(0)
    base = random_text("base", 150)
    edits = [rng.sample(range(150), rng.randrange(6)) for _ in range(250)]
    texts = [
        replace_words(base, *positions, mark=f"m{i}x")
        for i, positions in enumerate(edits)
    ]
    texts += [random_text(i, 40) for i in range(30)]
    result = jaccard.similarity_join(documents(spark, texts), block_rows=block_rows)
    expected = brute_force(dict(enumerate(texts)))
    assert bag(rows(result)) == bag(expected)
    deduped_df = jaccard.drop_near_duplicates(
        documents(spark, texts), block_rows=block_rows
    )
    assert sorted(rows(deduped_df, "doc_id")) == sorted({row[1:2] for row in expected})


def test_deduplicating_large_cluster_limits_replication_across_tiles(
    spark, monkeypatch
):
    verify_tiles = jaccard._verify_tiles
    row_counts = []

    def verify_tiles_spy(tiled_df, **options):
        row_counts.append(tiled_df.count())
        return verify_tiles(tiled_df, **options)

    monkeypatch.setattr(jaccard, "_verify_tiles", verify_tiles_spy)
    texts = [f"{random_text('base', 100)} {i}" for i in range(5000)]
    deduped_df = jaccard.drop_near_duplicates(documents(spark, texts), block_rows=32)
    assert rows(deduped_df, "doc_id") == [(0,)]
    assert sum(row_counts) < 4 * len(texts)


def test_transitive_matches_at_threshold_and_edge_case_texts(spark):
    words = random_text("chain", 200).split()
    long_text = random_text("long", 100_000)
    texts = [" ".join(words[start : start + 94]) for start in (0, 10, 20, 31)]
    texts += [
        None,
        "",
        "***",
        "***",
        "?",
        "One, two!",
        "one two",
        "two one",
        long_text,
        replace_words(long_text, 9),
    ]
    result = rows(jaccard.similarity_join(documents(spark, texts)).orderBy("doc_id"))
    assert result == brute_force(dict(enumerate(texts)))
    assert [row[1] for row in result] == [0, 0, 0, 3, 4, 4, 6, 6, 8, 9, 9, 11, 12, 12]


def test_keeps_one_row_per_cluster(spark):
    a, b, c = (random_text(seed, 200) for seed in "abc")
    records = [(5, a), (5, a), (None, a), (9, replace_words(a, 3)), (9, b), (None, c)]
    deduped_df = jaccard.drop_near_duplicates(documents(spark, records))
    assert bag(rows(deduped_df)) == bag(
        (*row, *CONFLICTING_COLUMNS) for row in [(5, a), (9, b), (None, c)]
    )


def test_empty_table_has_no_clusters(spark):
    assert rows(jaccard.similarity_join(documents(spark, []))) == []


def test_banding_uses_fewest_bands_for_target_recall():
    banding = Banding.for_recall(0.8, 0.9999)
    assert banding == Banding(bands=31, rows=6)
    assert Banding(30, 6).chance(0.8) < 0.9999 <= banding.chance(0.8)
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.01, 0.9999)
