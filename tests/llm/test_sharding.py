import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import documents, stored
from tests.support import bag, get_executed_plan, rows
from touchline.llm import queries, sharding


def assert_balanced_and_contiguous(assignments, num_shards):
    slots_by_shard = defaultdict(list)
    for shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    base_size, remainder = divmod(len(assignments), num_shards)
    for shard in range(num_shards):
        assert sorted(slots_by_shard[shard]) == list(
            range(base_size + (shard < remainder))
        )


def test_generated_corpus_is_sharded_without_python_udfs_or_single_partition(
    spark, folders
):
    result = queries.document_shards(spark, folders["sf0.01"])
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in stored(folders["sf0.01"], "documents")
    }
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert bag(rows(result.drop("shard", "slot"))) == bag(expected)
    assert_balanced_and_contiguous(rows(result, "shard", "slot"), 40)
    assert not any(
        term in get_executed_plan(result)
        for term in ("Python", "Arrow", "RDD", "SinglePartition")
    )


def test_sizes_and_checksums_are_computed_after_sharding(spark, folders, monkeypatch):
    original_shuffle = sharding.shuffle_into_shards

    # Inject a fault: append a character to every text in the shuffle output.
    def corrupting_shuffle(*args):
        return original_shuffle(*args).withColumn("text", F.concat("text", F.lit("!")))

    monkeypatch.setattr(sharding, "shuffle_into_shards", corrupting_shuffle)
    texts = [
        f"{row['text']}!".encode() for row in stored(folders["sf0.001"], "documents")
    ]
    actual = rows(
        queries.document_shards(spark, folders["sf0.001"]), "size", "text_crc32"
    )
    assert bag(actual) == bag((len(text) + 16, zlib.crc32(text)) for text in texts)


@pytest.mark.parametrize(
    "count, shards", [(0, 4), (3, 40), (20_011, 1), (20_011, 7), (5_000, 999)]
)
def test_shard_sizes_are_exact(spark, count, shards):
    result = sharding.shuffle_into_shards(spark.range(count), shards, "id")
    assert_balanced_and_contiguous(rows(result, "shard", "slot"), shards)
    assert sorted(rows(result, "id")) == [(i,) for i in range(count)]


def test_shuffle_order_is_uniform_and_depends_only_on_seed(spark):
    def get_shuffled_positions(num_partitions, seed):
        ids_df = spark.range(10_000, numPartitions=num_partitions)
        result = sharding.shuffle_into_shards(ids_df, 10, "id", seed).orderBy("id")
        return np.array(
            [1000 * shard + slot for shard, slot in rows(result, "shard", "slot")]
        )

    baseline = get_shuffled_positions(1, seed=0)
    reseeded = get_shuffled_positions(1, seed=1)
    assert np.array_equal(baseline, get_shuffled_positions(13, seed=0))
    for before, after in ((np.arange(10_000), baseline), (baseline, reseeded)):
        bin_counts = np.histogram2d(before, after, bins=20)[0]
        assert 270 < ((bin_counts - 25) ** 2 / 25).sum() < 460


@pytest.mark.parametrize("hot_key", ["NULL", "7"])
def test_skewed_key_is_distributed_across_all_shards(spark, hot_key):
    skewed_df = spark.range(30_000).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, id + 10) AS id"
    )
    actual = rows(sharding.shuffle_into_shards(skewed_df, 10, "id"))
    assert bag(row[:1] for row in actual) == bag(rows(skewed_df))
    assert_balanced_and_contiguous([row[1:] for row in actual], 10)
    counts = Counter(
        (shard, slot // 300) for key, shard, slot in actual if key in (None, 7)
    )
    assert (
        len(counts) == 100 and 60 < min(counts.values()) and max(counts.values()) < 140
    )


def test_communication_matrix_follows_hypergeometric_distribution():
    source_sizes = np.array([4, 6])
    target_sizes = np.array([5, 5])
    observed = Counter(
        sharding.sample_communication_matrix(source_sizes, target_sizes, seed)[0, 0]
        for seed in range(4000)
    )
    for count in range(5):
        probability = math.comb(5, count) * math.comb(5, 4 - count) / math.comb(10, 4)
        assert observed[count] / 4000 == pytest.approx(probability, abs=0.025)


def test_communication_matrix_has_exact_marginals_for_a_trillion_rows():
    source_sizes = np.array([0, 7 * 10**11, 3 * 10**11])
    target_sizes = np.full(1000, 10**9)
    matrix = sharding.sample_communication_matrix(source_sizes, target_sizes, seed=-1)
    assert np.array_equal(matrix.sum(axis=1), source_sizes)
    assert np.array_equal(matrix.sum(axis=0), target_sizes)


def test_written_shards_preserve_null_duplicate_and_large_rows(spark, tmp_path):
    docs_df = documents(
        spark, [(None, None), (None, ""), (1, "x"), (1, "x"), (2, "y" * 2_000_000)]
    )
    result = sharding.shuffle_into_shards(docs_df.withColumn("slot", F.lit("old")), 2)
    sharding.write_shards(result, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert bag(rows(written_df.drop("shard", "slot"))) == bag(rows(docs_df))
    assert_balanced_and_contiguous(rows(written_df, "shard", "slot"), 2)
