"""Sample the raw tables for development, preserving referential integrity."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators import running
from touchline.operators.joins import lookup, semi_join, union_all
from touchline.sources.scratch import materialize
from touchline.sources.tables import table_path

# (table name, join key to the previous table, row count column in the report)
_TABLE_JOIN_CHAIN = (
    ("tournaments", "tournament_id", "tournament_rows"),
    ("matches", "tournament_id", "match_rows"),
    ("goals", "match_id", "goal_rows"),
    ("players", "player_id", "player_rows"),
)


def sample_tournament_ids(
    tournaments: DataFrame, share: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample the fraction `share` of the tournament ids (at least one) in hash order.

    The sample is deterministic for the same ids and seed, regardless of row order or duplicates.
    """
    ids = tournaments.select("tournament_id").dropna().distinct()
    order_by = [F.xxhash64(F.lit(seed), "tournament_id"), "tournament_id"]
    ranked_ids = running.over(ids, [], order_by, place=running.row_number())
    sample_size = ranked_ids.agg(
        F.greatest(F.round(F.count("*") * share), F.lit(1))
    ).scalar()
    return ranked_ids.filter(F.col("place") <= sample_size).select("tournament_id")


def write_sample(
    tables: Mapping[str, DataFrame], output_dir: str, share: float = 0.1, seed: int = 0
) -> DataFrame:
    """Write the sampled editions and all their matches, goals and scorers to a new data directory.

    Returns each table's row count per sampled edition.
    """
    parent_df = materialize(sample_tournament_ids(tables["tournaments"], share, seed))
    sampled_tables = {}
    for name, join_key, _ in _TABLE_JOIN_CHAIN:
        df = semi_join(tables[name], parent_df, join_key)
        path = table_path(output_dir, name)
        df.write.parquet(path)
        parent_df = sampled_tables[name] = df.sparkSession.read.schema(
            df.schema
        ).parquet(path)
    return count_rows_per_edition(**sampled_tables)


def count_rows_per_edition(
    tournaments: DataFrame, matches: DataFrame, goals: DataFrame, players: DataFrame
) -> DataFrame:
    """Count each edition's rows in every table, avoiding join fan-out from duplicates."""
    match_keys = matches.select("tournament_id", "match_id").distinct()
    goal_counts = lookup(
        goals.groupBy("match_id", "player_id").count(), match_keys, "match_id"
    )
    scorers = goal_counts.groupBy("tournament_id", "player_id").agg(
        F.sum("count").alias("goal_rows")
    )
    player_counts = players.groupBy("player_id").agg(F.count("*").alias("player_rows"))
    partial_counts = [
        tournaments.select("tournament_id", F.lit(1).alias("tournament_rows")),
        matches.select("tournament_id", F.lit(1).alias("match_rows")),
        lookup(scorers, player_counts, "player_id", "left").drop("player_id"),
    ]
    count_cols = [
        F.zeroifnull(F.sum(name)).alias(name) for _, _, name in _TABLE_JOIN_CHAIN
    ]
    return union_all(partial_counts).groupBy("tournament_id").agg(*count_cols)
