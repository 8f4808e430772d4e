"""Unique row identifiers based on storage position, which distinguish even duplicate rows."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.sources.scratch import materialize

POSITION_COLUMNS = ("_file", "_row")


def with_positions(df: DataFrame) -> DataFrame:
    """Add numeric `_file` and `_row` columns that form a unique row ID, stable across scans.

    Direct Parquet scans use the existing file metadata. Other inputs are assigned IDs and
    materialized first, since their row order can change between scans.
    """
    if _is_parquet_scan(df) and _has_unique_file_ids(df):
        file_id = F.xxhash64("_metadata.file_name")
        row_index = F.col("_metadata.row_index")
        return df.withColumns({"_file": file_id, "_row": row_index})
    row_id = F.monotonically_increasing_id()
    return materialize(df.withColumns({"_file": F.lit(0), "_row": row_id}))


def _is_parquet_scan(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().optimizedPlan()
    is_scan = (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )
    return is_scan and "_metadata" not in map(str.lower, df.columns)


def _has_unique_file_ids(df: DataFrame) -> bool:
    """Return whether all file names and their hashes are unique, using only the scan's listing."""
    file_names = pa.array(
        [path.rpartition("/")[2] for path in df.inputFiles()], pa.string()
    )
    file_names_df = df.sparkSession.createDataFrame(pa.table({"name": file_names}))
    return len(set(file_names_df.select(F.xxhash64("name")).collect())) == len(
        file_names
    )
