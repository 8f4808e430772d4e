import itertools
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    bag,
    get_executed_plan,
    make_df,
    find_connected_components,
    rows,
    within_one_edit,
)
from touchline.operators import running
from touchline.operators.actions import run_concurrently
from touchline.operators.components import connected_components
from touchline.operators.iteration import iterate
from touchline.operators.joins import lookup, semi_join
from touchline.operators.spelling import (
    explode_edit_keys,
    filter_fuzzy_match_candidates,
)
from touchline.operators.versions import get_latest_records

MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "24",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_uses_skew_join_between_aggregations_on_join_key(spark, configure, how):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    fact_df = spark.range(50_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id % 100) AS key", "xxhash64(id) AS payload"
    )
    lookup_df = spark.range(200).groupBy(F.expr("id % 100 AS key")).count()
    result_df = (
        lookup(fact_df, lookup_df, "key", how)
        .groupBy("key")
        .agg(F.count("*"), F.max("payload"))
    )
    assert "skew=true" in get_executed_plan(result_df)
    assert sum(count for _, count, _ in rows(result_df)) == 50_000


def test_semi_join_does_not_duplicate_rows_or_match_null_keys(spark):
    fact_df = make_df(spark, v=[1, 1, 2, 3], k=["a", "a", "b", None])
    assert rows(semi_join(fact_df, make_df(spark, k=["a", "a", None]), "k")) == [
        (1, "a"),
        (1, "a"),
    ]


def test_get_latest_records_drops_older_versions_before_shuffle(spark):
    versions_df = make_df(
        spark, key_id=[1, 3, 3, 2, 4], id=[*"aaab", None], v=[1, None, None, 2, 3]
    )
    latest_df = get_latest_records(versions_df, ["id"])
    assert sorted(rows(latest_df)) == [(2, "b", 2), (3, "a", None)]
    pre_shuffle_plan = get_executed_plan(latest_df).split("Exchange")[-1]
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.parametrize("by", [[], ["group"]])
@pytest.mark.parametrize("size", [40, 600])
def test_running_aggregates_match_native_window_functions(spark, configure, by, size):
    configure(MANY_PARTITIONS_CONF)
    rng = random.Random(size)
    df = make_df(
        spark,
        id=list(range(size)),
        group=[rng.choice(["hot", "hot", "hot", None, "a", "b"]) for _ in range(size)],
        score=[rng.choice([None, *range(20)]) for _ in range(size)],
        value=[rng.randint(-5, 50) for _ in range(size)],
    )
    order_by = [F.desc_nulls_first("score"), "id"]
    window = Window.partitionBy(*by).orderBy(*order_by)
    actual_df = running.over(
        df,
        by,
        order_by,
        number=running.row_number(),
        total=running.total("value"),
        best=running.preceding_max("value"),
        recent=running.recent("value", 6),
    )
    expected_df = df.select(
        "*",
        F.row_number().over(window),
        F.sum("value").over(window),
        F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.collect_list("value").over(window.rowsBetween(-5, 0)),
    )
    assert sorted(rows(actual_df)) == sorted(rows(expected_df))


def test_rank_handles_ties_spanning_multiple_partitions(spark, configure):
    configure(MANY_PARTITIONS_CONF)
    df = spark.range(900, numPartitions=16).selectExpr(
        "id",
        "if(id % 7 = 0, NULL, 'hot') AS group",
        "nullif(greatest(id % 11, 5), 9) AS score",
    )
    order_by = [F.desc_nulls_first("score")]
    ranked_df = running.over(df, ["group"], order_by, rank=running.rank("score"))
    expected_rank = F.rank().over(Window.partitionBy("group").orderBy(*order_by))
    assert sorted(rows(ranked_df)) == sorted(rows(df.select("*", expected_rank)))


def test_running_distributes_identical_rows_across_partitions(
    spark, configure, monkeypatch
):
    configure(MANY_PARTITIONS_CONF)
    materialized_dfs = []
    original_materialize = running.materialize

    def capture_materialized(partitioned_df):
        materialized_dfs.append(original_materialize(partitioned_df))
        return materialized_dfs[0]

    monkeypatch.setattr(running, "materialize", capture_materialized)
    duplicates_df = spark.range(4000, numPartitions=8).selectExpr(
        "id div 9999 AS key", "1 AS value"
    )
    numbered_df = running.over(
        duplicates_df, ["key"], ["value"], number=running.row_number()
    )
    assert sorted(rows(numbered_df, "number")) == [
        (number,) for number in range(1, 4001)
    ]
    assert max(rows(materialized_dfs[0].groupBy("_slice").count(), "count")) == (500,)


def test_connected_components_handles_long_chain_hub_and_isolated_nodes(spark):
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(300)]
    edges += [(400, node) for node in range(401, 500)] + [(500, 500), (0, 1), (1, 0)]
    edges += [(rng.randrange(600, 700), rng.randrange(600, 700)) for _ in range(60)]
    src, dst = zip(*edges)
    components_df = connected_components(
        make_df(spark, n=list(range(700))), make_df(spark, a=src, b=dst)
    )
    assert bag(rows(components_df)) == bag(find_connected_components(range(700), edges))


def test_strings_share_edit_key_iff_within_one_edit(spark):
    alphabet = ["a", "1", ":", "\N{GRINNING FACE}"]
    texts = [
        "".join(word)
        for size in range(4)
        for word in itertools.product(alphabet, repeat=size)
    ]
    texts += [
        f"{'x' * size}{suffix}"
        for size in (61, 62, 63, 300)
        for suffix in ("ab", "ba", "bb", "b")
    ]
    edit_keys_df = explode_edit_keys(make_df(spark, text=texts), "text")
    groups = rows(
        edit_keys_df.groupBy("edit_key").agg(F.collect_set("text").alias("texts")),
        "texts",
    )
    matched_pairs = {
        pair for (group,) in groups for pair in itertools.product(group, repeat=2)
    }
    assert matched_pairs == {
        pair for pair in itertools.product(texts, texts) if within_one_edit(*pair)
    }


def test_candidate_filter_retains_all_pairs_within_one_edit(spark):
    texts = [
        "".join(word)
        for size in range(6)
        for word in itertools.product("aé", repeat=size)
    ]
    pairs = [pair for pair in itertools.product(texts, texts) if within_one_edit(*pair)]
    matching_rows = [
        (block, *member)
        for block, pair in enumerate(pairs)
        for member in enumerate(pair)
    ]
    blocks, ids, values = zip(
        *matching_rows, (-1, 0, "Kern"), (-1, 1, "Lind"), (-2, 0, "Kern")
    )
    candidates_df = filter_fuzzy_match_candidates(
        make_df(spark, block=blocks, id=ids, text=values), ["block"], "text"
    )
    assert sorted(rows(candidates_df)) == matching_rows


def test_iterate_raises_when_not_converged(spark):
    def increment(state):
        return state.selectExpr("id + 1 AS id")

    assert rows(
        iterate(spark.range(1), increment, F.max("id") < 3, steps_per_write=2)
    ) == [(4,)]
    with pytest.raises(RuntimeError, match="not settled"):
        iterate(
            spark.range(1), increment, F.max("id") > 0, steps_per_write=2, max_steps=4
        )


@pytest.mark.parametrize(("threads", "expected"), [(1, []), (2, ["ran"])])
def test_run_concurrently_propagates_action_failure(spark, threads, expected):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            {"first": lambda: 1 / 0, "second": lambda: completed.append("ran")},
            threads,
        )
    assert completed == expected
