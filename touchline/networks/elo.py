"""Elo-style ratings from men's matches, carried forward from year to year.

Years are processed sequentially, but all matches within a year are rated in parallel. Years are
batched into five-year spans, each run as one Spark query over the teams active in it. A team's
rating is then stored under its next active span, so inactive teams are never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.teams import RESULTS
from touchline.models.sides import (
    filter_valid_team_pairs,
    unpivot_sides,
    weighted_count,
)
from touchline.models.staging import stage_weighted_matches
from touchline.operators.versions import filter_not_null
from touchline.sources.scratch import materialize_with_metric, scratch_path

INITIAL_RATING = 1500.0
# A lead of this many points makes a team ten times as likely to win as to lose.
RATING_SCALE = 400
# Maximum rating change in a single year.
K_FACTOR = 100

_YEARS_PER_SPAN = 5
_YEAR_OFFSETS = range(_YEARS_PER_SPAN)
_RESULTS_SCHEMA = (
    "team_name string, span long, next_span long, rating double, "
    + ", ".join(
        f"played_{offset} long, rating_{offset} double" for offset in _YEAR_OFFSETS
    )
)


def compute_ratings_by_year(matches: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Compute each team's rating at the end of every year in which it played.

    All matches in a year use the start-of-year ratings. A rating then changes by `K_FACTOR` times
    the team's mean of actual minus expected points, so years weigh equally regardless of match count.
    """
    spark = matches.sparkSession
    head_to_head, years = _aggregate_head_to_head(matches, tournaments)
    team_window = Window.partitionBy("team_name").orderBy("span")
    team_spans = head_to_head.filter("turn IS NULL").withColumns(
        {
            "next_span": F.lead("span").over(team_window),
            "is_new": F.lag("span").over(team_window).isNull(),
        }
    )
    schedule = team_spans.unionByName(
        filter_not_null(head_to_head, "turn"), allowMissingColumns=True
    )
    schedule_path, results_path = (
        scratch_path(spark, name) for name in ("schedule", "ratings")
    )
    by_span = schedule.withColumn("folder", F.col("span")).hint("rebalance", "folder")
    by_span.write.partitionBy("folder").parquet(schedule_path)

    new_teams = team_spans.filter("is_new").selectExpr("team_name", "span AS next_span")
    new_teams.withColumn("rating", F.lit(INITIAL_RATING)).write.parquet(results_path)
    reader = spark.read.schema(_RESULTS_SCHEMA)
    for span in sorted({year - year % _YEARS_PER_SPAN for year in years}):
        span_ratings = spark.sql(
            _build_span_query(
                [offset for offset in _YEAR_OFFSETS if span + offset in years]
            ),
            meetings=spark.read.schema(schedule.schema).parquet(
                f"{schedule_path}/folder={span}"
            ),
            ratings=reader.parquet(results_path).filter(F.col("next_span") == span),
        )
        span_ratings.sortWithinPartitions("next_span").write.mode("append").parquet(
            results_path
        )

    stack_args = ", ".join(
        f"span + {offset}, played_{offset}, rating_{offset}" for offset in _YEAR_OFFSETS
    )
    stack_expr = (
        f"stack({len(_YEAR_OFFSETS)}, {stack_args}) AS (year, matches_played, rating)"
    )
    return filter_not_null(
        reader.parquet(results_path).selectExpr("team_name", stack_expr),
        "matches_played",
    )


def _aggregate_head_to_head(
    matches: DataFrame, tournaments: DataFrame
) -> tuple[DataFrame, list[int]]:
    """Return points per team, opponent, `span` and `turn` (year offset), and the distinct years.

    Each team also gets one row per span with a null turn and opponent, which carries its rating
    through the span.
    """
    dated_matches = filter_not_null(
        stage_weighted_matches(matches, tournaments, with_year=True), "year"
    )
    points = weighted_count(F.col("won")) + 0.5 * weighted_count(F.col("drew"))
    offset = F.pmod("year", F.lit(_YEARS_PER_SPAN))
    keys = ["team_name", "span", "turn", "opponent"]
    return materialize_with_metric(
        unpivot_sides(
            filter_valid_team_pairs(dated_matches).filter(
                F.col("result").isin(*RESULTS)
            )
        )
        .withColumns({"span": F.col("year") - offset, "turn": offset})
        .groupingSets([keys, keys[:2]], *keys)
        .agg(F.sum("copies").alias("matches_played"), points.alias("earned")),
        F.collect_set(F.col("span") + F.col("turn")),
    )


def _build_span_query(year_offsets: Sequence[int]) -> str:
    """Build SQL that updates `rating` over a span, adding `played_<offset>` and `rating_<offset>`.

    Uses a single statement because Spark would re-analyse the plan at every chained DataFrame call.
    """
    # A fixture has one row per side, so the opponent's rating can be derived from their sum.
    fixture_window = (
        "PARTITION BY least(team_name, opponent), greatest(team_name, opponent)"
    )
    rating_diff = f"sum(rating) OVER ({fixture_window}) - 2 * rating"
    residual = (
        f"earned - matches_played / (1 + pow(10, ({rating_diff}) / {RATING_SCALE}))"
    )
    match_count = "sum(IF(turn IS NULL, NULL, matches_played))"
    new_rating = f"max(rating) + zeroifnull({K_FACTOR} * sum(IF(turn IS NULL, NULL, surprise)) / {match_count})"

    query, history_cols = "SELECT * FROM {ratings}", []
    for offset in year_offsets:
        # As in `lookup`, hide the partitioning from the planner so it can split skewed partitions.
        state_cols = ", ".join(
            ["greatest(team_name, team_name) AS team_name", "rating", *history_cols]
        )
        passthrough_aggs = ", ".join(
            f"max({name}) AS {name}" for name in ["span", "next_span", *history_cols]
        )
        query = f"""
            SELECT team_name, {passthrough_aggs}, {new_rating} AS rating,
                   {match_count} AS played_{offset}, {new_rating} AS rating_{offset}
            FROM (SELECT *, {residual} AS surprise
                  FROM {{meetings}} JOIN (SELECT {state_cols} FROM ({query})) USING (team_name)
                  WHERE turn = {offset} OR turn IS NULL)
            GROUP BY team_name"""
        history_cols += [f"played_{offset}", f"rating_{offset}"]
    return query
