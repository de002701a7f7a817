"""Validate distributed model fits against dense NumPy solutions, and the bootstrap against brute-force resampling."""

import itertools

import numpy as np
import pandas as pd
import pytest

from rookery.models import accuracy, sleep
from rookery.plans import modelling
from rookery.plans.cross_checks import render_cross_check_sql
from rookery.schemas import FACTORS
from tests.support import assert_same_rows, run_sql, collect_tuples


@pytest.fixture(scope="module", params=["awkward", "sample"])
def data_dir(request, awkward_dir, data_root):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def games(data_dir) -> pd.DataFrame:
    sql = f"""
        SELECT DISTINCT *, (result = 'win')::DOUBLE AS won
        FROM ({render_cross_check_sql("local_rows")}) LEFT JOIN ({render_cross_check_sql("day_figures")}) USING (username, local_day)
    """
    return run_sql(data_dir, sql).to_pandas()


def test_adjusted_hour_effects(spark, data_dir, games):
    hour_dummies = pd.get_dummies(games.local_hour)
    design = np.hstack([hour_dummies, pd.get_dummies(games.username)]).astype(float)
    mean = games.won.mean()
    effects = np.linalg.solve(
        design.T @ design + np.eye(design.shape[1]), design.T @ (games.won - mean)
    )
    expected = [
        (
            int(hour),
            int(hour_dummies[hour].sum()),
            games.won[hour_dummies[hour]].mean(),
            mean + effect,
        )
        for hour, effect in zip(hour_dummies, effects)
    ]
    assert_same_rows(
        collect_tuples(modelling.adjusted_hour_effects(spark, data_dir)), expected
    )


def test_accuracy_factor_model(spark, data_dir, games):
    predictors = ["my_rating", *FACTORS]
    expected = []
    for time_class, group in (
        games[games.my_rating > 0]
        .dropna(subset=["my_accuracy", *FACTORS])
        .groupby("time_class")
    ):
        design = np.column_stack([np.ones(len(group)), group[predictors]])
        estimates = [(None, None)] * 6
        if len(group) >= 10 and np.linalg.matrix_rank(design) == 6:
            coefficients, (rss,), *_ = np.linalg.lstsq(
                design, group.my_accuracy.astype(float)
            )
            std_errors = np.sqrt(rss / (len(group) - 6)) * np.linalg.norm(
                np.linalg.pinv(design), axis=1
            )
            estimates = zip(coefficients, std_errors)
        expected += [
            (time_class, term, len(group), *estimate)
            for term, estimate in zip(["intercept", *predictors], estimates)
        ]
    assert any(row[-1] for row in expected)
    assert_same_rows(
        collect_tuples(modelling.accuracy_factor_model(spark, data_dir)), expected
    )


def test_accuracy_factor_model_returns_nulls_for_small_or_rank_deficient_groups(spark):
    rng = np.random.default_rng(0)
    base_pdf = pd.DataFrame(
        rng.integers(1, 99, (40, 6)), columns=["my_accuracy", "my_rating", *FACTORS]
    ).astype(float)
    cases = {
        "few": base_pdf[:9],
        "constant": base_pdf.assign(sleep_hours=7.1),
        "dependent": base_pdf.assign(
            steps=3 * base_pdf.resting_bpm - base_pdf.caffeine_mg + 1_000
        ),
        "perfect": base_pdf.assign(my_accuracy=5 + base_pdf.steps / 4),
    }
    games_df = spark.createDataFrame(
        pd.concat([pdf.assign(time_class=name) for name, pdf in cases.items()])
    )
    estimates = collect_tuples(
        accuracy.factor_model(games_df).where("term = 'steps'"),
        "time_class",
        "coefficient",
        "std_error",
    )
    null_estimates = [(name, None, None) for name in ("few", "constant", "dependent")]
    assert_same_rows(estimates, [*null_estimates, ("perfect", 0.25, 0.0)])


def assert_minimises_each_players_loss(models_df, games: pd.DataFrame) -> None:
    """Assert each player's loss gradient is near zero.

    The L2 penalty makes the loss 1-strongly convex, so the gradient norm bounds the error in every coefficient.
    """
    valid_games = games[(games.my_rating > 0) & (games.opponent_rating > 0)].dropna(
        subset="sleep_hours"
    )
    groups = {
        username: group
        for username, group in valid_games.groupby("username")
        if len(group) >= 10
    }
    fits = collect_tuples(models_df)
    assert groups and sorted(fit[:2] for fit in fits) == sorted(
        (username, len(pdf)) for username, pdf in groups.items()
    )
    for username, _, *coefficients in fits:
        group = groups[username]
        x = np.array(
            [
                np.ones(len(group)),
                (group.my_rating - group.opponent_rating) / 400,
                group.sleep_hours - 7,
            ]
        )
        win_probability = (1 + np.tanh(coefficients @ x / 2)) / 2
        assert np.linalg.norm(x @ (win_probability - group.won) + coefficients) < 1e-4


def test_player_sleep_models(spark, data_dir, games):
    assert_minimises_each_players_loss(
        modelling.player_sleep_models(spark, data_dir), games
    )


def test_player_sleep_models_converge_on_degenerate_data(spark):
    rng = np.random.default_rng(1)
    base_pdf = pd.DataFrame(
        {
            "my_rating": rng.integers(1, 3_000, 2_000),
            "opponent_rating": 1_500,
            "sleep_hours": 24.0,
        }
    )
    cases = {
        "always wins": base_pdf.assign(won=1.0),
        "separable": base_pdf.assign(
            won=1.0 * (base_pdf.my_rating > 1_500),
            sleep_hours=rng.uniform(0, 24, len(base_pdf)),
        ),
        "one absurd rating": base_pdf[:40].assign(
            won=[1.0, 0.0] * 20, my_rating=[10**7, 1_100] + [1_900, 1_100] * 19
        ),
        "wild rating": base_pdf[:10].assign(
            won=[1.0] * 9 + [0.0], my_rating=[1_500] * 8 + [90_000, 4_000]
        ),
    }
    games = pd.concat([pdf.assign(username=name) for name, pdf in cases.items()])
    games["result"] = np.where(games.won, "win", "loss")
    assert_minimises_each_players_loss(
        sleep.fit_player_models(spark.createDataFrame(games)), games
    )


def create_sleep_games(spark, player_counts: np.ndarray):
    """Build a games DataFrame from per-player counts: (rested wins, rested non-wins, short-sleep wins, short-sleep non-wins)."""
    categories = [(7.0, "win"), (9.5, "loss"), (6.9, "win"), (0.0, "draw")]
    rows = [
        (f"p{i}", *category)
        for i, counts in enumerate(player_counts)
        for category, n in zip(categories, counts)
        for _ in range(n)
    ]
    return spark.createDataFrame(
        pd.DataFrame(rows, columns=["username", "sleep_hours", "result"])
    )


def compute_win_rate_gaps(totals: np.ndarray) -> np.ndarray:
    totals = totals[totals[:, :2].any(axis=1) & totals[:, 2:].any(axis=1)]
    return totals[:, 0] / totals[:, :2].sum(axis=1) - totals[:, 2] / totals[:, 2:].sum(
        axis=1
    )


def assert_central_interval(
    row, player_counts: np.ndarray, resample_indices: np.ndarray
) -> None:
    assert row[:3] == (
        len(player_counts),
        player_counts[:, :2].sum(),
        player_counts[:, 2:].sum(),
    )
    assert row.difference == pytest.approx(
        compute_win_rate_gaps(player_counts.sum(axis=0, keepdims=True))[0]
    )
    bounds = np.quantile(
        compute_win_rate_gaps(player_counts[resample_indices].sum(axis=1)),
        [0.01, 0.04, 0.96, 0.99],
        method="inverted_cdf",
    )
    assert bounds[0] <= row.low <= bounds[1] and bounds[2] <= row.high <= bounds[3]


def test_bootstrap_matches_exhaustive_resampling_for_few_players(spark):
    player_counts = np.array(
        [[9, 1, 2, 5], [3, 3, 0, 0], [0, 0, 4, 1], [1, 6, 5, 2], [30, 20, 10, 25]]
    )
    row = sleep.bootstrap_effect_interval(
        create_sleep_games(spark, player_counts)
    ).first()
    assert_central_interval(
        row, player_counts, np.array(list(itertools.product(range(5), repeat=5)))
    )


def test_bootstrap_handles_multiple_groups_with_dominant_player(spark):
    rng = np.random.default_rng(2)
    player_counts = np.vstack(
        [rng.integers(1, 4, (1_200, 4)), [1_800, 700, 900, 1_600]]
    )
    games_df = create_sleep_games(spark, player_counts)
    row = sleep.bootstrap_effect_interval(games_df).first()
    assert_central_interval(
        row,
        player_counts,
        rng.integers(len(player_counts), size=(5_000, len(player_counts))),
    )
    assert sleep.bootstrap_effect_interval(games_df.repartition(5)).first() == row


def test_resample_group_counts_follow_multinomial_distribution(spark):
    samples_pdf = (
        sleep.sample_group_counts(spark, 1_200, 2_000, seed=0)
        .selectExpr("group", "inline(picks)")
        .toPandas()
    )
    probabilities = np.array([500, 500, 200]) / 1_200
    group_counts = samples_pdf.groupby("group").n_picks
    assert set(samples_pdf.groupby("resample").n_picks.sum()) == {1_200}
    assert group_counts.mean().to_numpy() == pytest.approx(
        1_200 * probabilities, rel=0.01
    )
    assert group_counts.var().to_numpy() == pytest.approx(
        1_200 * probabilities * (1 - probabilities), rel=0.15
    )
