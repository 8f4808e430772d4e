"""Connected components and shortest paths in the graph of men's matches."""

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from touchline.models.reports import title_counts
from touchline.models.sides import filter_valid_team_pairs, unpivot_sides
from touchline.models.staging import stage_tournaments, stage_weighted_matches
from touchline.operators.components import connected_components
from touchline.sources.scratch import materialize, scratch_path

_MAX_BROADCAST_TEAMS = 100_000


def find_circuits(matches: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Find each team's connected component (`circuit`), labelled by its first team in sort order.

    Ratings are only comparable within a component.
    """
    team_columns = ("home_team_canonical", "away_team_canonical")
    # `least` and `greatest` ignore nulls, so a team with a null opponent gets a self-loop.
    edge_columns = [
        F.least(*team_columns).alias("first"),
        F.greatest(*team_columns).alias("second"),
    ]
    edges = materialize(
        stage_weighted_matches(matches, tournaments)
        .select(*edge_columns)
        .dropna()
        .distinct()
    )
    vertices = edges.select(F.explode(F.array("first", "second"))).distinct()
    return connected_components(vertices, edges).toDF(
        "team_name", "circuit", "circuit_size"
    )


def find_shortest_win_chains(matches: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Return the length and first hop of each team's shortest win chain to the most titled team.

    Runs a breadth-first search from that champion. Each iteration joins only the current frontier
    and appends one level to the stored results. Teams with no such chain are omitted.
    """
    wins = unpivot_sides(
        filter_valid_team_pairs(stage_weighted_matches(matches, tournaments))
    ).filter("won")
    edges = materialize(wins.selectExpr("opponent AS beaten", "team_name").distinct())
    champion = title_counts(stage_tournaments(tournaments)).limit(1)
    level = champion.selectExpr(
        "country AS team_name", "0L AS distance", "string(NULL) AS via"
    )

    spark = matches.sparkSession
    levels_path = scratch_path(spark, "levels")
    reader = spark.read.schema(level.schema)
    for distance in count():
        observation = Observation()
        level.observe(observation, F.count("*").alias("teams")).write.mode(
            "append"
        ).parquet(levels_path)
        visited = reader.parquet(levels_path)
        if not observation.get["teams"]:
            return visited
        frontier = visited.filter(F.col("distance") == distance).selectExpr(
            "team_name AS beaten"
        )
        if observation.get["teams"] <= _MAX_BROADCAST_TEAMS:
            frontier = F.broadcast(frontier)
        level = (
            edges.join(frontier, "beaten", "left_semi")
            .groupBy("team_name")
            .agg(
                F.lit(distance + 1).cast("long").alias("distance"),
                F.min("beaten").alias("via"),
            )
            .join(visited, "team_name", "left_anti")
        )
