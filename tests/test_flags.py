"""Tests for bitmap membership flags and the data quality gate that uses them."""

import pytest
from pyspark.sql import functions as F

from tests.support import bag, get_executed_plan, make_df, rows
from touchline.operators import flags
from touchline.plans import gate
from touchline.schemas import RAW_TABLES
from touchline.sources.tables import read_tables


@pytest.mark.parametrize(
    "limit, join", [(1 << 20, "BroadcastHashJoin"), (0, "ShuffledHashJoin")]
)
def test_membership_flags_are_exact_for_each_join_strategy(
    spark, monkeypatch, limit, join
):
    monkeypatch.setattr(flags, "MAX_BROADCAST_BYTES", limit)
    ids = [start + n for start in (0, 32_500, 5 << 33) for n in range(600)] + [
        1_000_001
    ]
    ids_df, n = make_df(spark, n=ids), F.col("n")
    multiples_of_3 = ids_df.filter(n % 3 == 0)
    multiples_of_7 = ids_df.filter(n % 7 == 0)
    flagged_df = flags.with_membership_flags(
        ids_df,
        "n",
        third=multiples_of_3,
        seventh=multiples_of_7.union(multiples_of_7),
        none=ids_df.limit(0),
    )
    assert bag(rows(flagged_df)) == bag((k, k % 3 == 0, k % 7 == 0, False) for k in ids)
    assert join in get_executed_plan(flagged_df)


def test_quality_gate_does_not_shuffle_full_rows(spark, folders, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    raw_tables = read_tables(spark, folders["awkward"], *RAW_TABLES)
    assert "Exchange hashpartitioning" not in get_executed_plan(
        gate.judge("goals", raw_tables["goals"], raw_tables)
    )
