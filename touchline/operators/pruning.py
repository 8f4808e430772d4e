"""Key range filters for data skipping on sorted tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from touchline.functions.text import sql_string

MAX_RANGES = 32

_PREFIX_LENGTHS = [*range(21), 24, 32, 64, 256]


def build_key_range_filter(df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a Parquet pushdown filter that covers all string or integer keys in `df`.

    Keys are clustered by the longest prefix that yields about `MAX_RANGES` clusters, with one range
    per cluster. A small set of keys is therefore matched exactly, and one old outlier does not
    widen the range covering many recent keys.
    """
    keyed = df.select(*keys, F.concat_ws("/", *keys).alias("_name"))
    lengths = keyed.select("_name", F.explode(F.lit(_PREFIX_LENGTHS)).alias("length"))
    cluster_count = F.approx_count_distinct(F.left("_name", "length"), 0.2).alias(
        "clusters"
    )
    candidates = (
        lengths.groupBy("length")
        .agg(cluster_count)
        .filter(F.col("clusters") <= MAX_RANGES)
    )
    prefix_length = max((row.length for row in candidates.collect()), default=0)

    bounds = [
        F.struct(F.min(key), F.max(key), F.bool_or(F.isnull(key))).alias(key)
        for key in keys
    ]
    clusters = (
        keyed.groupBy(F.left("_name", F.lit(prefix_length))).agg(*bounds).collect()
    )
    predicates = [
        " AND ".join(_range_predicate_sql(key, cluster[key]) for key in keys)
        for cluster in clusters
    ]
    return F.expr(" OR ".join(predicates) or "false")


def _range_predicate_sql(key: str, bounds: Row) -> str:
    *endpoints, has_null = bounds
    conditions = [f"{key} IS NULL"] if has_null else []
    if None not in endpoints:
        lower, upper = (
            sql_string(value) if isinstance(value, str) else value
            for value in endpoints
        )
        conditions.append(f"{key} >= {lower} AND {key} <= {upper}")
    return f"({' OR '.join(conditions)})"
