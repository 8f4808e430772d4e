"""Approximate nearest neighbour search with an LSH forest.

Each tree hashes every vector to a bit string, one bit per random hyperplane, and is stored as a
sorted array of these hashes. A query descends each tree to its longest matching prefix. It then
ascends all trees together, one bit at a time, until it has enough candidates, which are ranked by
exact distance (Bawa, Condie and Ganesan, "LSH forest", 2005).

Vectors are hash-partitioned by id into shards of bounded size, each with its own forest, so
duplicate vectors do not cause skew. Query blocks are replicated to every shard, and the per-shard
results are merged.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.batches import lists_to_matrix

HASH_BITS = 32

CandidateFinder = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class LshForestConfig:
    """Index and search parameters for each shard's LSH forest.

    The search stops once the candidates reach both the fraction `share` of a shard's vectors and
    `min_candidates`. The defaults achieve recall above 0.95 even on unstructured vectors, the worst
    case. Clustered vectors need far lower settings; use `compute_recall` to tune them.
    """

    trees: int = 256
    share: float = 0.3
    min_candidates: int = 1000
    seed: int = 0

    def index(self, vectors: np.ndarray, k: int) -> CandidateFinder:
        """Index one shard and return a function that maps a query to its candidate row indices."""
        num_candidates = max(
            math.ceil(self.share * len(vectors)), self.min_candidates, k + 1
        )
        trees = PrefixTrees(vectors, self.trees, self.seed)
        return lambda query: trees.candidates(query, num_candidates)


class PrefixTrees:
    """An LSH forest stored as one sorted array of hashes, each prefixed with its tree index."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int):
        self.size, dimensions = vectors.shape
        self.centre = vectors.mean(axis=0)
        self.planes = np.random.default_rng(seed).normal(
            size=(dimensions, trees * HASH_BITS)
        )
        self.tree_numbers = np.arange(trees, dtype=np.int64) << HASH_BITS
        chunks = np.array_split(vectors, math.ceil(self.size / 256))
        hashes = np.concatenate([self.strings_of(chunk) for chunk in chunks]).ravel()
        order = np.argsort(hashes)
        self.strings = hashes[order]
        self.rows = (order // trees).astype(np.int32)

    def strings_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the hash of each vector in each tree."""
        sign_bits = (vectors - self.centre) @ self.planes > 0
        return np.packbits(sign_bits, axis=-1).view(">u4") | self.tree_numbers

    def longest_match(self, query_hashes: np.ndarray) -> int:
        """Return the bit length of the longest prefix shared with any vector in any tree."""
        positions = np.searchsorted(self.strings, query_hashes)
        adjacent_hashes = self.strings.take([positions - 1, positions], mode="clip")
        return HASH_BITS - int((adjacent_hashes ^ query_hashes).min()).bit_length()

    def candidates(self, query: np.ndarray, num_candidates: int) -> np.ndarray:
        """Shorten the query prefixes until `num_candidates` rows match and return their indices."""
        query_hashes = self.strings_of(query)
        is_candidate = np.zeros(self.size, bool)
        for shift in range(HASH_BITS - self.longest_match(query_hashes), HASH_BITS + 1):
            prefixes = query_hashes >> shift << shift
            starts, stops = np.searchsorted(
                self.strings, [prefixes, prefixes + (1 << shift)]
            )
            ends = np.cumsum(stops - starts)
            is_candidate[
                self.rows[np.arange(ends[-1]) + np.repeat(stops - ends, stops - starts)]
            ] = True
            if np.count_nonzero(is_candidate) >= min(num_candidates, self.size):
                break
        return np.flatnonzero(is_candidate)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    forest: LshForestConfig = LshForestConfig(),
    shard_rows: int = 16_384,
) -> DataFrame:
    """Return each query's approximate top `k` neighbours: `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need `vec_id` and `embedding`. `score` is the Euclidean distance in double
    precision, with ties broken by the smaller id. A query never matches its own id. Rows are
    skipped if the id is null, or the vector is null, zero, or has a null or non-finite component.
    Only vectors of the same dimension are compared. Rows with the same id are deduplicated, keeping
    the minimum distance. Each task holds about `shard_rows` vectors and half as many queries.
    """
    return _search(
        vectors, queries, k, shard_rows, lambda shard: forest.index(shard, k)
    )


def find_exact_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, shard_rows: int = 16_384
) -> DataFrame:
    """Return the exact nearest neighbours by brute force, as ground truth for `compute_recall`."""
    return _search(
        vectors, queries, k, shard_rows, lambda shard: lambda _: np.arange(len(shard))
    )


def compute_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were found, or 1 if there are none."""
    flagged = approximate.select("query_id", "vec_id", F.lit(1).alias("found"))
    joined = exact.join(flagged, ["query_id", "vec_id"], "left").fillna({"found": 0})
    return joined.agg(F.coalesce(F.avg("found"), F.lit(1.0))).first()[0]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return df.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero).select(
        F.col("vec_id").cast("long"),
        "embedding",
        F.size("embedding").alias("dimensions"),
    )


def _search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int,
    build_index: Callable[[np.ndarray], CandidateFinder],
) -> DataFrame:
    partition_counts = {
        "shard": max(math.ceil(vectors.count() / shard_rows), 1),
        "block": max(math.ceil(queries.count() * 2 / shard_rows), 1),
    }

    def partition_and_replicate(df: DataFrame, partition_col: str, replica_col: str):
        partition_id = F.pmod(
            F.xxhash64("vec_id"), F.lit(partition_counts[partition_col])
        ).cast("int")
        replica_id = F.explode(
            F.sequence(F.lit(0), F.lit(partition_counts[replica_col] - 1))
        )
        replicated = _filter_valid_vectors(df).select(
            "*", partition_id.alias(partition_col), replica_id.alias(replica_col)
        )
        return replicated.toDF(*replicated.columns).groupBy(
            "dimensions", "shard", "block"
        )

    candidates = (
        partition_and_replicate(vectors, "shard", "block")
        .cogroup(partition_and_replicate(queries, "block", "shard"))
        .applyInArrow(
            lambda shard, block: _search_shard(shard, block, k, build_index),
            "query_id long, vec_id long, score double",
        )
        .repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _search_shard(
    shard: pa.Table,
    block: pa.Table,
    k: int,
    build_index: Callable[[np.ndarray], CandidateFinder],
) -> pa.Table:
    """Return the top `k` candidates in a shard for each query in a block."""
    results = {"query_id": [], "vec_id": [], "score": []}
    if len(shard) and len(block):
        shard = shard.sort_by("vec_id")
        ids = shard["vec_id"].to_numpy()
        vectors = lists_to_matrix(shard["embedding"]).astype(float)
        find_candidates = build_index(vectors)
        for query_id, query in zip(
            block["vec_id"].to_pylist(), lists_to_matrix(block["embedding"])
        ):
            rows = find_candidates(query)
            rows = rows[ids[rows] != query_id]
            distances = np.sqrt(np.square(vectors[rows] - query).sum(axis=1))
            # Rows are sorted by id, so duplicate ids are adjacent and ties stay in id order.
            group_starts = np.flatnonzero(np.diff(ids[rows], prepend=ids[rows[:1]] - 1))
            distances = np.minimum.reduceat(distances, group_starts)
            top_k = np.argsort(distances, kind="stable")[:k]
            results["query_id"] += [query_id] * len(top_k)
            results["vec_id"] += ids[rows[group_starts[top_k]]].tolist()
            results["score"] += distances[top_k].tolist()
    types = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    return pa.table(results, schema=pa.schema(types))
