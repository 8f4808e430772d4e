"""Cluster teams into playing styles by goals scored and conceded."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.models.marts import team_performance
from touchline.models.reports import attack_defence
from touchline.models.sides import filter_complete_scores
from touchline.models.staging import stage_weighted_matches
from touchline.sources.scratch import materialize_with_metric

_MAX_ATTEMPTS = 5


def cluster_team_styles(
    matches: DataFrame, tournaments: DataFrame, num_clusters: int = 4
) -> DataFrame:
    """Cluster teams with enough men's matches using k-means on their mean `attack` and `defence`.

    Poor initialization can leave k-means in a local optimum, so it is retried with a new seed if
    the clusters explain less than half of the variance. If every attempt falls short, the best is
    returned with a warning. Clusters are numbered by descending goal difference.
    """
    scored_df = filter_complete_scores(stage_weighted_matches(matches, tournaments))
    teams_df = attack_defence(team_performance(scored_df))
    features_df, total_sum_of_squares = materialize_with_metric(
        teams_df.filter(F.col("team_name").isNotNull()).selectExpr(
            "team_name",
            "goals_for / matches_played AS attack",
            "goals_against / matches_played AS defence",
        ),
        F.count("*") * (F.var_pop("attack") + F.var_pop("defence")),
    )
    if not total_sum_of_squares:
        return features_df.selectExpr(
            "*",
            "0L AS cluster_id",
            "attack AS centre_attack",
            "defence AS centre_defence",
        )

    vectors_df = features_df.withColumn(
        "features", array_to_vector(F.array("attack", "defence"))
    )
    models = []
    for seed in range(_MAX_ATTEMPTS):
        models.append(KMeans(k=num_clusters, seed=seed, maxIter=200).fit(vectors_df))
        if models[-1].summary.trainingCost <= total_sum_of_squares / 2:
            break
    else:
        logging.getLogger(__name__).warning(
            "no %d styles explain half of the variance", num_clusters
        )
    clustered_df = min(models, key=lambda model: model.summary.trainingCost).transform(
        vectors_df
    )

    centroids = clustered_df.groupBy("prediction").avg("attack", "defence").collect()
    centroids.sort(key=lambda centroid: (centroid[2] - centroid[1], centroid[1]))
    labels, attack_means, defence_means = (
        F.lit(list(values)) for values in zip(*centroids)
    )
    cluster_id = F.array_position(labels, F.col("prediction")) - 1
    return clustered_df.select(
        *features_df.columns,
        cluster_id.alias("cluster_id"),
        F.get(attack_means, cluster_id.cast("int")).alias("centre_attack"),
        F.get(defence_means, cluster_id.cast("int")).alias("centre_defence"),
    )
