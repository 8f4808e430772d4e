"""Tests for column profiling on tables large enough to need many tasks."""

import re

from tests.support import bag, rows, select
from touchline.quality import profile
from touchline.schemas import RAW_TABLES
from touchline.sources.tables import read_tables


def test_partition_count_scales_with_table_size(spark):
    def get_partition_count(num_rows):
        profile_df = profile.profile_tables(
            {"numbers": spark.range(num_rows).selectExpr("id", "-id AS negative")}
        )
        plan = profile_df._jdf.queryExecution().executedPlan().toString()
        return int(
            re.search(r"hashpartitioning\(slot\S+ number\S+ text\S+ (\d+)\)", plan)[1]
        )

    num_rows = 4_000_000 * spark.sparkContext.defaultParallelism
    assert get_partition_count(4 * num_rows) >= 3 * get_partition_count(num_rows)


def test_partial_counts_merge_across_batches_and_tasks(
    spark, folders, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    monkeypatch.setattr(profile, "BYTES_PER_COUNT", 2000)
    monkeypatch.setattr(profile, "CELLS_PER_TASK", 1000)
    profile_df = profile.profile_tables(
        read_tables(spark, folders["awkward"], *RAW_TABLES)
    )
    assert bag(rows(profile_df)) == bag(
        select(folders["awkward"], "SELECT * FROM column_profile")
    )
