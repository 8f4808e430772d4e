import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import stored, table
from tests.support import rows
from touchline.llm import neighbours, queries
from touchline.llm.neighbours import HASH_BITS, PrefixTrees


def embeddings(spark, records):
    padded = [(*record, "clash", "clash") for record in records]
    types = dict(
        vec_id="int64", embedding=pa.list_(pa.float32()), shard="string", rank="string"
    )
    return table(spark, padded, **types)


def test_nearest_embeddings_returns_exact_distances_with_high_recall(spark, folders):
    records = stored(folders["sf0.1"], "embeddings")
    vectors = {row["vec_id"]: row["embedding"] for row in records}
    result = (
        queries.nearest_embeddings(spark, folders["sf0.1"]).orderBy("rank").collect()
    )
    query_ids = [vec_id for vec_id in vectors if vec_id % 100 == 0]
    hits = 0
    for query_id in query_ids:
        distances = {
            i: math.dist(vectors[query_id], vectors[i])
            for i in vectors
            if i != query_id
        }
        top_k = [row for row in result if row.query_id == query_id]
        assert [row.rank for row in top_k] == list(range(1, 11))
        expected_scores = sorted(distances[row.vec_id] for row in top_k)
        assert [row.score for row in top_k] == pytest.approx(expected_scores, rel=1e-14)
        hits += len(
            {row.vec_id for row in top_k}
            & set(sorted(distances, key=distances.get)[:10])
        )
    assert hits >= 0.95 * 10 * len(query_ids)


def test_recall_on_random_vectors_across_multiple_shards(spark):
    points = np.random.default_rng(0).normal(size=(20_000, 64))
    vectors_df = embeddings(spark, enumerate(points.tolist()))
    query_df = vectors_df.filter("vec_id % 400 = 0")
    approx_df = neighbours.find_nearest_neighbours(vectors_df, query_df)
    assert 0.9 <= neighbours.compute_recall(
        approx_df, neighbours.find_exact_neighbours(vectors_df, query_df)
    )


def test_candidates_are_exactly_the_longest_prefix_matches():
    vectors = np.random.default_rng(1).normal(size=(500, 8))
    trees = PrefixTrees(vectors, trees=5, seed=0)
    for query in vectors[:10] + 0.1:
        min_xors = (trees.strings_of(vectors) ^ trees.strings_of(query)).min(axis=1)
        prefix_lengths = np.array(
            [HASH_BITS - int(bits).bit_length() for bits in min_xors]
        )
        assert trees.longest_match(trees.strings_of(query)) == prefix_lengths.max()
        expected = np.flatnonzero(prefix_lengths >= np.sort(prefix_lengths)[-30])
        assert trees.candidates(query, 30).tolist() == expected.tolist()


def test_ties_between_identical_vectors_are_broken_by_lowest_id(spark):
    vectors_df = embeddings(spark, [(vec_id, [1.0, 2.0]) for vec_id in range(300)])
    result = neighbours.find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id < 40"), k=3, shard_rows=50
    )
    assert result.count() == 120
    top_k_df = result.filter("query_id = 1").orderBy("rank")
    assert rows(top_k_df) == [(1, 1, 0, 0.0), (1, 2, 2, 0.0), (1, 3, 3, 0.0)]


def test_invalid_and_duplicate_vectors_are_dropped(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    records = [(1, [1.0, 0.0]), (2, [4.0, 4.0]), (2, [4.0, 4.0]), (None, [1.0, 1.0])]
    vectors_df = embeddings(spark, [*records, *enumerate(invalid, 10)])
    assert sorted(rows(neighbours.find_nearest_neighbours(vectors_df, vectors_df))) == [
        (1, 1, 2, 5.0),
        (2, 1, 1, 5.0),
    ]


def test_empty_tables(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(1, [1.0])])
    assert rows(neighbours.find_nearest_neighbours(empty_df, single_row_df)) == []
    assert rows(neighbours.find_nearest_neighbours(single_row_df, empty_df)) == []
