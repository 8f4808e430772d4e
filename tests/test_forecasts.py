"""Tests for the forecasting models, evaluated on a holdout set of later matches."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import make_tournament, match, rows, select, table
from touchline.forecasts import queries
from touchline.forecasts.backtest import run_backtest
from touchline.forecasts.fixtures import build_fixtures
from touchline.forecasts.goals import TOLERANCE, GoalModel
from touchline.forecasts.styles import cluster_team_styles
from touchline.forecasts.titles import TEAMS_PER_STAGE, compute_title_probabilities
from touchline.sources.tables import read_tables

LABELS = ["home team win", "draw", "away team win"]


def split_by_year(folder, value_expr, condition="true"):
    """Split valid matches' values into a pre-2021 training list and a holdout dict by match ID."""
    records = select(
        folder,
        f"""SELECT year(match_date) >= 2021, match_id, {value_expr} FROM current_matches
            WHERE match_date IS NOT NULL AND home || away IS NOT NULL AND {condition}""",
    )
    return [row[2] for row in records if not row[0]], {
        row[1]: row[2] for row in records if row[0]
    }


def collect_predictions(predictions_df):
    return {row[0]: row[2:] for row in rows(predictions_df)}


def read_inputs(spark, folder):
    return read_tables(spark, folder, "matches", "tournaments")


def replace_holdout_outcomes(tables):
    """Overwrite match outcomes from 2021 onward and all tournament outcomes to detect leakage."""
    is_holdout = F.col("match_date") >= "2021"
    outcome = dict(
        home_team_score=9, away_team_score=0, extra_time=1, penalty_shootout=1
    )
    match_overrides = {
        name: F.when(is_holdout, value).otherwise(F.col(name))
        for name, value in dict(outcome, result="draw").items()
    }
    tournament_overrides = {"winner": F.lit("Nobody"), "host_won": F.lit(1)}
    return {
        "matches": tables["matches"].withColumns(match_overrides),
        "tournaments": tables["tournaments"].withColumns(tournament_overrides),
    }


def test_goal_model_beats_mean_baseline(spark, folders, tmp_path):
    folder = folders["sf0.1"]
    predictions = collect_predictions(
        run_backtest("goals", **read_inputs(spark, folder), folder=str(tmp_path))
    )
    scores_expr = "[home_team_score, away_team_score]"
    train, holdout = split_by_year(
        folder, scores_expr, "home_team_score >= 0 AND away_team_score >= 0"
    )
    actual = np.array(list(holdout.values()))
    model_mse = np.mean((actual - [predictions[match_id] for match_id in holdout]) ** 2)
    baseline_mse = np.mean((actual - np.mean(train, axis=0)) ** 2)
    assert len(holdout) > 5000 and model_mse < 0.85 * baseline_mse
    metrics = rows(
        spark.read.parquet(f"{tmp_path}/accuracy"), "cases", "model", "baseline"
    )
    assert metrics == [pytest.approx((len(holdout), model_mse, baseline_mse))]


def test_goal_model_converges_within_tolerance(spark, folders):
    fixtures_df = build_fixtures(**read_inputs(spark, folders["sf0.001"]))
    neutral_df = fixtures_df.withColumns(
        {"home_hosts": F.lit(False), "away_hosts": F.lit(False)}
    )
    model = GoalModel.fit(neutral_df)
    strengths = {team: np.array(pair) for team, *pair in rows(model.teams)}
    actual_goals, expected_goals = (
        defaultdict(lambda: np.full(2, 12.0)) for _ in range(2)
    )
    baseline_goals = np.array(model.usual_goals[1::-1])
    for row in neutral_df.where(
        "home_team_score >= 0 AND away_team_score >= 0"
    ).collect():
        score = np.array([row.home_team_score, row.away_team_score])
        for direction in (1, -1):
            team, opponent = (row.home_team, row.away_team)[::direction]
            actual_goals[team] += score[::direction]
            expected_goals[team] += (
                baseline_goals[::direction] * strengths[opponent][::-1]
            )
    for team, fitted in strengths.items():
        assert fitted == pytest.approx(
            actual_goals[team] / expected_goals[team], rel=TOLERANCE
        )


def test_outcome_model_beats_class_prior_baseline(spark, folders, tmp_path):
    folder = folders["sf0.1"]
    predictions = collect_predictions(
        run_backtest("outcomes", **read_inputs(spark, folder), folder=str(tmp_path))
    )
    label_expr = f"list_position({LABELS}, result) - 1"
    train, holdout = split_by_year(folder, label_expr, f"result IN {LABELS}")
    class_priors = np.bincount(train) / len(train)
    model_log_loss = -np.mean(
        np.log([predictions[match_id][label] for match_id, label in holdout.items()])
    )
    baseline_log_loss = -np.mean(np.log(class_priors[list(holdout.values())]))
    assert len(holdout) > 5000 and model_log_loss < 0.92 * baseline_log_loss
    assert np.sum(list(predictions.values()), axis=1) == pytest.approx(1, abs=1e-9)
    metrics = rows(
        spark.read.parquet(f"{tmp_path}/accuracy"), "cases", "model", "baseline"
    )
    assert metrics == [pytest.approx((len(holdout), model_log_loss, baseline_log_loss))]


@pytest.mark.parametrize("model", ["goals", "outcomes"])
def test_backtest_predicts_all_holdout_matches_without_leakage(
    spark, folders, tmp_path, model
):
    tables = read_inputs(spark, folders["awkward"])
    predictions = collect_predictions(
        run_backtest(model, **tables, folder=f"{tmp_path}/a")
    )
    perturbed = collect_predictions(
        run_backtest(model, **replace_holdout_outcomes(tables), folder=f"{tmp_path}/b")
    )
    assert set(predictions) == set(split_by_year(folders["awkward"], "1")[1])
    for match_id, values in predictions.items():
        assert all(0 < value < 100 for value in values)
        assert values == pytest.approx(perturbed[match_id], abs=1e-9)


def test_outcome_probabilities_are_uniform_without_training_data(spark, tmp_path):
    matches = table(
        spark, "matches", [match("m", "Arden", "Borea", match_date="2022-01-01")]
    )
    predictions_df = run_backtest(
        "outcomes",
        matches,
        table(spark, "tournaments", [make_tournament()]),
        str(tmp_path),
    )
    assert collect_predictions(predictions_df) == {"m": pytest.approx((1 / 3,) * 3)}


def test_title_probabilities_are_consistent_and_beat_uniform_baseline(spark, folders):
    forecast = queries.forecast_title_chances(spark, folders["sf0.1"]).toPandas()
    by_tournament = forecast.groupby("tournament_id")
    for stage, num_teams in TEAMS_PER_STAGE.items():
        totals = by_tournament[f"p_{stage}"].sum(min_count=1).dropna()
        assert np.allclose(
            totals, by_tournament.size()[totals.index].clip(upper=num_teams), atol=1e-4
        )
    probs = (
        forecast[[f"p_{stage}" for stage in TEAMS_PER_STAGE]]
        .ffill(axis=1)
        .fillna(1.0)
        .to_numpy()
    )
    assert (np.diff(probs) <= 1e-12).all() and (probs > 0).all() and (probs <= 1).all()

    sql = "SELECT tournament_id, champion FROM latest_tournaments"
    winners = dict(select(folders["sf0.1"], sql))
    winner_rows = forecast[
        (forecast.team_name == forecast.tournament_id.map(winners))
        & (forecast.year >= 2021)
    ]
    uniform_log_loss = np.log(
        winner_rows.tournament_id.map(by_tournament.size())
    ).mean()
    assert (
        len(winner_rows) > 100
        and -np.log(winner_rows.p_title).mean() < 0.85 * uniform_log_loss
    )


def test_title_probabilities_do_not_leak_current_or_future_results(spark, folders):
    tables = read_inputs(spark, folders["awkward"])
    columns = ["tournament_id", "team_id", "team_name", "p_title"]
    predictions, perturbed = (
        {
            row[:3]: row[3]
            for row in rows(
                compute_title_probabilities(**inputs).where("year <= 2021"), *columns
            )
        }
        for inputs in (tables, replace_holdout_outcomes(tables))
    )
    assert predictions and predictions == pytest.approx(perturbed)


@pytest.mark.parametrize(("score", "styles"), [(1, [0, 0]), (3, [0, 1])])
def test_clustering_handles_fewer_distinct_teams_than_clusters(spark, score, styles):
    matches = table(spark, "matches", [match("m", "Arden", "Borea", score, 1)] * 10)
    clusters_df = cluster_team_styles(
        matches, table(spark, "tournaments", [make_tournament()])
    )
    assert sorted(rows(clusters_df, "team_name", "cluster_id")) == list(
        zip(["Arden", "Borea"], styles)
    )
