"""Model tests: holdout accuracy on the sample data, detection of injected patterns, and sanity checks on edge cases."""

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from rookery.models import repertoire
from rookery.models.turning_points import detect_turning_points
from rookery.plans import modelling, pinned
from rookery.plans.cross_checks import render_cross_check_sql
from rookery.plans.pinned import LEARN_BEFORE
from tests.support import (
    NEW_YEAR_EPOCH,
    assert_same_rows,
    to_epoch_seconds,
    make_game,
    write_input_tables,
    run_sql,
    create_input_df,
    collect_tuples,
)

SECONDS_PER_DAY = 86_400


def distinct_games(data_dir) -> pd.DataFrame:
    sql = f"SELECT DISTINCT * EXCLUDE (pgn) FROM ({render_cross_check_sql('local_rows')}) ORDER BY end_time, game_id"
    return run_sql(data_dir, sql).to_pandas()


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def sample(sample_dir):
    return distinct_games(sample_dir)


@pytest.fixture(scope="module")
def earlier(sample):
    return sample[sample.end_time < LEARN_BEFORE]


@pytest.fixture(scope="module")
def later(sample):
    return sample[sample.end_time >= LEARN_BEFORE]


def test_win_probability_beats_win_rate_baseline_on_holdout(
    spark, sample_dir, earlier, later, tmp_path
):
    predictions = modelling.win_probability_model(
        spark, sample_dir, str(tmp_path), LEARN_BEFORE
    ).toPandas()

    def log_loss(p_win):
        return -np.log(np.where(predictions.won, p_win, 1 - p_win)).mean()

    assert len(predictions) == len(later)
    assert log_loss(predictions.p_win) < 0.9 * log_loss(
        (earlier.result == "win").mean()
    )
    assert list(tmp_path.glob("win_model/*/metadata"))


def test_estimated_accuracy_beats_mean_baseline_on_holdout(
    spark, sample_dir, sample, earlier
):
    estimates = pinned.estimate_missing_accuracy(spark, sample_dir).toPandas()

    def rmse(predicted):
        return np.sqrt(((estimates.my_accuracy - predicted) ** 2).mean())

    assert len(estimates) == len(sample) - earlier.my_accuracy.count()
    assert rmse(estimates.estimated_accuracy) < 0.8 * rmse(earlier.my_accuracy.mean())


def test_recommendations_beat_popularity_baseline_on_holdout(
    spark, sample_dir, earlier, later
):
    codes_by_player = (
        earlier.dropna(subset="eco_code").groupby("username").eco_code.agg(set)
    )
    player_counts = Counter(code for codes in codes_by_player for code in codes)
    popular_codes = sorted(player_counts, key=lambda code: (-player_counts[code], code))
    baseline = {
        (name, code)
        for name, played_codes in codes_by_player.items()
        for code in [c for c in popular_codes if c not in played_codes][:5]
    }
    holdout_pairs = set(zip(later.username, later.eco_code))

    recommendations = set(
        collect_tuples(
            pinned.opening_recommendations(spark, sample_dir), "username", "eco_code"
        )
    )
    assert len(recommendations) == 5 * len(codes_by_player)
    assert not any(code in codes_by_player[name] for name, code in recommendations)
    assert len(recommendations & holdout_pairs) > len(baseline & holdout_pairs)


def test_rating_forecast_is_accurate_with_calibrated_intervals(
    spark, sample_dir, later
):
    december_games = later[
        (later.end_time < to_epoch_seconds("2025-01-01")) & (later.my_rating > 0)
    ]
    actual_ratings = december_games.groupby(
        ["username", "time_class"], as_index=False
    ).my_rating.last()
    rows = pinned.rating_forecast(spark, sample_dir).toPandas().merge(actual_ratings)
    assert len(rows) > 100
    assert (rows.forecast - rows.my_rating).abs().mean() < 1.05 * (
        rows.last_rating - rows.my_rating
    ).abs().mean()
    assert 0.7 < rows.my_rating.between(rows.low, rows.high).mean() < 0.9


def test_playing_time_clusters_converge_and_explain_variance(spark, sample_dir, sample):
    counts = pd.crosstab(sample.username, sample.local_hour).loc[
        lambda df: df.sum(axis=1) >= 20
    ]
    shares = counts.div(counts.sum(axis=1), axis=0)
    assignments = (
        modelling.playing_time_clusters(spark, sample_dir)
        .toPandas()
        .set_index("username")
        .sort_index()
    )
    centroids = shares.groupby(assignments.cluster).mean()
    distances = np.linalg.norm(
        shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert list(assignments.index) == list(shares.index) and list(centroids.index) == [
        0,
        1,
        2,
        3,
    ]
    assert list(assignments.peak_hour) == list(counts.idxmax(axis=1))
    assert np.allclose(assignments.distance, distances.min(axis=1))
    assert (assignments.distance**2).sum() < 0.7 * (
        (shares - shares.mean()) ** 2
    ).sum().sum()


# Invariants that every row of a model's output must satisfy, regardless of input.
SANITY_CHECKS = {
    pinned.win_probability_model: "p_win > 0 AND p_win < 1",
    pinned.estimate_missing_accuracy: "estimated_accuracy BETWEEN 0 AND 100",
    modelling.playing_time_clusters: "cluster BETWEEN 0 AND 3 AND distance >= 0",
    pinned.opening_recommendations: "place BETWEEN 1 AND 5",
    pinned.rating_forecast: "low <= forecast AND forecast <= high AND last_rating > 0",
}


@pytest.mark.parametrize("job", SANITY_CHECKS, ids=lambda job: job.__name__)
def test_edge_case_output_is_valid_and_independent_of_row_order(
    spark, awkward, awkward_dir, tmp_path, job
):
    result_df = job(spark, awkward_dir)
    assert set(collect_tuples(result_df.selectExpr(SANITY_CHECKS[job]))) == {(True,)}

    write_input_tables(tmp_path, **{name: rows[::-2] for name, rows in awkward.items()})
    write_input_tables(
        tmp_path, **{name: rows[-2::-2] for name, rows in awkward.items()}
    )
    assert_same_rows(
        collect_tuples(job(spark, str(tmp_path))),
        collect_tuples(result_df),
        tolerance=1e-12,
    )


@pytest.mark.parametrize(
    "job, hidden, prediction",
    [
        (
            pinned.win_probability_model,
            {"result": "draw", "my_accuracy": 1.0, "num_moves": 1},
            "p_win",
        ),
        (
            pinned.estimate_missing_accuracy,
            {"my_accuracy": 1.0, "opponent_accuracy": 2.0},
            "estimated_accuracy",
        ),
    ],
)
def test_predictions_have_no_target_leakage(
    spark, awkward, awkward_dir, tmp_path, job, hidden, prediction
):
    games = [
        {**row, **hidden} if row["end_time"] >= LEARN_BEFORE else row
        for row in awkward["games"]
    ]
    altered_dir = write_input_tables(tmp_path, **{**awkward, "games": games})
    assert_same_rows(
        *(
            collect_tuples(job(spark, d), "username", "game_id", prediction)
            for d in (altered_dir, awkward_dir)
        )
    )


@pytest.mark.parametrize("tile_cells", [12, 1_000])
def test_recommendations_follow_similar_players_and_are_limited_to_available_codes(
    spark, monkeypatch, tile_cells
):
    monkeypatch.setattr(repertoire, "TILE_CELLS", tile_cells)
    repertoires = {f"many{i}": ["A00", "A01"] for i in range(9)} | {
        "few": ["E10", "E11"],
        "new": ["E10"],
    }
    games = [
        make_game(code, name, eco_code=code)
        for name, codes in repertoires.items()
        for code in codes
    ]
    recommendations = repertoire.recommend_openings(
        create_input_df(spark, "games", [*games, make_game(1, "none", eco_code=None)])
    )
    assert sorted(
        collect_tuples(recommendations.where("username IN ('new', 'none')"))
    ) == [
        ("new", 1, "E11"),
        ("new", 2, "A00"),
        ("new", 3, "A01"),
    ]


@pytest.mark.parametrize("hours", [[7], [7, 7], [7, 23, 7]])
def test_clustering_handles_fewer_distinct_players_than_clusters(
    spark, tmp_path, hours
):
    games = [
        make_game(i, f"p{n}", NEW_YEAR_EPOCH + hour * 3_600)
        for n, hour in enumerate(hours)
        for i in range(20)
    ]
    below_threshold_games = [make_game(i, "Bo") for i in range(19)]
    assignments = modelling.playing_time_clusters(
        spark,
        write_input_tables(
            tmp_path, games=games + below_threshold_games * 2, tracked_players=[]
        ),
    )
    assert sorted(collect_tuples(assignments, "n_games", "peak_hour", "distance")) == [
        (20, hour, 0.0) for hour in sorted(hours)
    ]


def test_detects_injected_turning_points_and_ignores_linear_trend(spark):
    rng = random.Random(4)
    curves = {
        "peaks": lambda day: -8 * abs(day - 30),
        "recovers": lambda day: 8 * abs(day - 25),
        "zigzags": lambda day: 8 * (day - abs(day - 15) + abs(day - 40)),
        "stalls": lambda day: min(20 * day, 380 + day),
        "climbs": lambda day: 8 * day,
    }
    games = [
        make_game(
            day,
            name,
            NEW_YEAR_EPOCH + day * SECONDS_PER_DAY,
            my_rating=1_500 + curve(day) + rng.randint(-2, 2),
        )
        for name, curve in curves.items()
        for day in range(60)
    ]
    edge_cases = [
        make_game(
            "unrated", "climbs", NEW_YEAR_EPOCH + 20 * SECONDS_PER_DAY + 5, my_rating=0
        ),
        make_game("undated", "climbs", 0),
        make_game(1, "Bo"),
    ]
    turning_points = detect_turning_points(
        create_input_df(spark, "games", games * 2 + edge_cases)
    )
    assert sorted(collect_tuples(turning_points, "username", "utc_day", "kind")) == [
        ("peaks", date(2024, 1, 31), "peak"),
        ("recovers", date(2024, 1, 26), "trough"),
        ("stalls", date(2024, 1, 21), "downturn"),
        ("zigzags", date(2024, 1, 16), "peak"),
        ("zigzags", date(2024, 2, 10), "trough"),
    ]
    peak = turning_points.where("username = 'peaks'").first()
    assert (peak.trend_before, peak.trend_after) == pytest.approx((240, -240), abs=3)


def test_turning_points_have_few_false_positives_on_autocorrelated_noise(spark):
    rng, games = random.Random(5), []
    for player in range(50):
        noise = 0.0
        for day in range(150):
            noise = 0.75 * noise + rng.gauss(0, 12)
            games.append(
                make_game(
                    day,
                    f"p{player}",
                    NEW_YEAR_EPOCH + day * SECONDS_PER_DAY,
                    my_rating=int(1_500 + noise),
                )
            )
    assert (
        len(
            set(
                collect_tuples(
                    detect_turning_points(create_input_df(spark, "games", games)),
                    "username",
                )
            )
        )
        <= 5
    )


def test_unusual_form_detects_injected_slump_and_reduced_sleep(spark, tmp_path):
    slump_days = range(70, 84)
    games = [make_game(1, "Bo", my_accuracy=None)]
    factor_rows = [{"entry_id": -1, "username": "Ada", "sleep_hours": 0.0}]
    for day in range(210):
        results, accuracy, sleep_hours = (
            (["loss"] * 2, 60.0, 5.0)
            if day in slump_days
            else (["win", "loss"], 80.0, 8.0)
        )
        games += [
            make_game(
                f"{day}-{i}",
                "Ada",
                NEW_YEAR_EPOCH + day * SECONDS_PER_DAY,
                r,
                my_accuracy=accuracy,
            )
            for i, r in enumerate(results)
        ]
        games += [make_game(day, "Always wins", NEW_YEAR_EPOCH + day * SECONDS_PER_DAY)]
        local_day = date(2024, 1, 1) + timedelta(day)
        factor_rows += [
            {
                "entry_id": day,
                "username": "Ada",
                "local_day": local_day,
                "sleep_hours": sleep_hours,
                "steps": 5,
            }
        ]

    (anomaly,) = modelling.unusual_form(
        spark,
        write_input_tables(
            tmp_path, games=games * 2, daily_factors=factor_rows, tracked_players=[]
        ),
    ).collect()
    assert anomaly[:4] == ("Ada", date(2024, 3, 11), date(2024, 3, 24), "cold")
    assert (anomaly.n_games, anomaly.win_rate, anomaly.usual_win_rate) == (28, 0.0, 0.5)
    assert (anomaly.avg_my_accuracy, anomaly.usual_accuracy) == (60.0, 80.0)
    assert (
        anomaly.sleep_hours_change,
        anomaly.steps_change,
        anomaly.caffeine_mg_change,
    ) == (-3.0, 0.0, None)


def test_unusual_form_detects_long_slump_with_three_games_per_week(spark, tmp_path):
    rng, slump_weeks = random.Random(1), range(20, 30)
    games = [
        make_game(
            f"{week}-{day}",
            name,
            NEW_YEAR_EPOCH + (7 * week + day) * SECONDS_PER_DAY,
            rng.choice(["win", "loss"]),
        )
        | {
            "my_accuracy": rng.gauss(
                66 if name == "Ada" and week in slump_weeks else 80, 5
            )
        }
        for name in ("Ada", "Bo")
        for week in range(60)
        for day in (0, 2, 4)
    ]
    anomalies = modelling.unusual_form(
        spark,
        write_input_tables(tmp_path, games=games, daily_factors=[], tracked_players=[]),
    )
    assert [anomaly[:4] for anomaly in collect_tuples(anomalies)] == [
        ("Ada", date(2024, 5, 20), date(2024, 7, 28), "cold")
    ]


@pytest.mark.parametrize("n_days", [30, 100, 250])
def test_turning_points_have_few_false_positives_on_random_walks(spark, n_days):
    walks = 1_500 + np.random.default_rng(n_days).normal(0, 12, (100, n_days)).cumsum(
        axis=1
    )
    games = [
        make_game(
            day, f"p{i}", NEW_YEAR_EPOCH + day * SECONDS_PER_DAY, my_rating=int(r)
        )
        for (i, day), r in np.ndenumerate(walks)
    ]
    assert (
        len(
            set(
                collect_tuples(
                    detect_turning_points(create_input_df(spark, "games", games)),
                    "username",
                )
            )
        )
        <= 5
    )


def test_recommendations_with_many_codes_are_independent_of_tile_size(
    spark, monkeypatch
):
    rng = random.Random(2)
    game_rows = [
        make_game(i, f"p{i % 150}", eco_code=f"A{rng.randrange(1_300)}")
        for i in range(6_000)
    ]
    games = create_input_df(spark, "games", game_rows)
    single_tile_rows = collect_tuples(repertoire.recommend_openings(games))
    monkeypatch.setattr(repertoire, "TILE_CELLS", 130 * 1_300)
    assert len({row["eco_code"] for row in game_rows}) > 1_200
    assert_same_rows(
        collect_tuples(repertoire.recommend_openings(games)), single_tile_rows
    )
