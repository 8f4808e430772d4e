"""Uniformly shuffle rows into shards of exact sizes, using only DataFrame functions.

Rows start in source partitions, and each shard is split into target partitions of known sizes.
In a uniform shuffle, the row counts sent from each source to each target follow a multivariate
hypergeometric distribution, so that communication matrix is sampled first. Each source then
permutes its rows and distributes them according to the matrix, and each target permutes the rows it
receives (Gustedt, "Randomized permutations in a coarse grained parallel environment", 2003). No
step requires a global sort or global row numbering.

Partitions and permutations are derived from key hashes, so the result is deterministic across
clusters, input partitionings and task retries. The exception is key skew: rows in a skewed source
partition are salted individually and checkpointed.
"""

import json
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.corpus import checkpoint_rows

# Limits the matrix to about 8 MiB, since it is sampled on the driver and broadcast.
MAX_CELLS = 1 << 20
MAX_SOURCES = 1 << 10
# A source is skewed above twice the mean row count plus this margin for random variation.
_SLACK = 100


def shuffle_into_shards(
    rows: DataFrame, shards: int, key: str | Sequence[str] = "doc_id", seed: int = 0
) -> DataFrame:
    """Assign each row a zero-based `shard` and a contiguous, zero-based `slot` within that shard.

    Shard sizes differ by at most one row, with larger shards first; small inputs leave some empty.
    `key` should be unique. Rows with duplicate or null keys still get distinct slots. Small groups
    of them tend to stay together; skewed keys are spread in an order that depends on input layout.
    All columns are preserved, except that existing `shard` or `slot` columns are overwritten.
    `rows` is scanned twice, first for its keys only, and must not change between scans.
    """
    if not 1 <= shards <= MAX_CELLS:
        raise ValueError(f"shards must be between 1 and {MAX_CELLS}")
    key_hash = F.xxhash64(F.lit(seed), *([key] if isinstance(key, str) else key))
    hashed_df, source_counts = _split_skewed_sources(
        rows.select(F.struct("*").alias("row"), key_hash.alias("lot"))
    )

    total = int(source_counts.sum())
    desired_sources = min(
        max(math.isqrt(total) // 2, 1), MAX_SOURCES, MAX_CELLS // shards
    )
    num_sources = 1 << (desired_sources.bit_length() - 1)
    targets_per_shard = math.ceil(num_sources / shards)
    target_sizes = np.concatenate(
        [
            _split_evenly(size, targets_per_shard)
            for size in _split_evenly(total, shards)
        ]
    )
    matrix = sample_communication_matrix(
        source_counts.reshape(-1, num_sources).sum(axis=0), target_sizes, seed
    )

    end_offsets = F.from_json(
        F.lit(json.dumps(matrix.cumsum(axis=1).tolist())), "array<array<long>>"
    )
    routing_df = rows.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(end_offsets).alias("source", "ends")
    )
    source_df = hashed_df.withColumn(
        "source", F.pmod("lot", F.lit(num_sources)).cast("int")
    )
    routed_df = _permute_within_partitions(source_df, "source").join(
        F.broadcast(routing_df), "source"
    )
    target = _bisect_right(F.col("ends"), F.col("place"), len(target_sizes))
    shuffled_df = _permute_within_partitions(
        routed_df.select("row", "lot", target.alias("target")), "target"
    )

    shard = F.expr(f"int(target div {targets_per_shard})")
    target_in_shard = F.col("target") % targets_per_shard
    size = F.lit(total // shards).cast("long") + (shard < total % shards).cast("long")
    slot_offset = target_in_shard * F.floor(size / targets_per_shard) + F.least(
        target_in_shard, size % targets_per_shard
    )
    row = (
        F.col("row")
        .withField("shard", shard)
        .withField("slot", slot_offset + F.col("place"))
    )
    return shuffled_df.select(row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, path: str, rows_per_file: int = 0) -> None:
    """Write Parquet to a new directory, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def sample_communication_matrix(
    source_sizes: np.ndarray, target_sizes: np.ndarray, seed: int
) -> np.ndarray:
    """Sample the number of rows each source sends to each target in a uniform random shuffle."""
    rng = np.random.default_rng(seed % (1 << 64))
    remaining_capacity = target_sizes.copy()
    matrix = []
    for source_size in source_sizes:
        matrix.append(_sample_hypergeometric(rng, remaining_capacity, source_size))
        remaining_capacity -= matrix[-1]
    return np.array(matrix)


def _sample_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample `sample_size` items without replacement and return the count per category.

    Items are selected with equal probability, and any surplus or shortfall is corrected the same
    way. Every step is unbiased, so the distribution is exact. Unlike NumPy's built-in sampler, this
    is not limited to a population of one billion.
    """
    sampled = np.zeros_like(population)
    while shortfall := sample_size - sampled.sum():
        pool = population - sampled if shortfall > 0 else sampled
        sampled = sampled + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return sampled


def _split_skewed_sources(hashed_df: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Salt the hashes in skewed source partitions, and return all rows and per-source counts."""
    source = F.pmod("lot", F.lit(MAX_SOURCES))

    def count_by_source(df: DataFrame) -> np.ndarray:
        source_counts = dict(df.groupBy(source).count().collect())
        return np.array(
            [source_counts.get(source_id, 0) for source_id in range(MAX_SOURCES)],
            np.int64,
        )

    counts = count_by_source(hashed_df)
    is_skewed = counts > 2 * counts.mean() + _SLACK
    if not is_skewed.any():
        return hashed_df, counts
    in_skewed_source = source.isin(np.flatnonzero(is_skewed).tolist())
    salted_hash = F.xxhash64("lot", F.monotonically_increasing_id())
    salted_df = checkpoint_rows(
        hashed_df.filter(in_skewed_source).withColumn("lot", salted_hash)
    )
    return hashed_df.filter(~in_skewed_source).union(salted_df), np.where(
        is_skewed, 0, counts
    ) + count_by_source(salted_df)


def _split_evenly(total: int, num_parts: int) -> np.ndarray:
    return total // num_parts + (np.arange(num_parts) < total % num_parts).astype(
        np.int64
    )


def _permute_within_partitions(rows: DataFrame, partition_col: str) -> DataFrame:
    """Add `place`, each row's zero-based position in a pseudorandom ordering of its partition."""
    window = Window.partitionBy(partition_col).orderBy(
        F.xxhash64(F.lit(partition_col), "lot")
    )
    return rows.withColumn("place", F.row_number().over(window) - 1)


def _bisect_right(sorted_array: Column, value: Column, size: int) -> Column:
    """Count the elements <= `value` in an ascending array of length `size`, using binary search."""
    steps = F.lit([1 << bit for bit in reversed(range(size.bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.get(sorted_array, acc + step - 1) <= value, acc + step
        ).otherwise(acc),
    )
