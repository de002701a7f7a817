"""Check player pools, strengths and replayed ratings against game-by-game reference implementations."""

import random
from collections import Counter, defaultdict
from functools import partial

import pytest

from rookery.models.pools import player_pools
from rookery.models.strength import monthly_ratings, strengths
from rookery.plans import ratings
from rookery.plans.cross_checks import render_cross_check_sql
from rookery.sources.tables import read_table
from tests.metering import metered
from tests.support import (
    assert_same_rows,
    to_epoch_seconds,
    make_game,
    instant,
    write_input_tables,
    run_sql,
    create_input_df,
    collect_tuples,
)


@pytest.fixture(scope="module")
def scores(awkward_dir) -> list[tuple[str, str, str, float]]:
    """Return (month, player, opponent, points) for both sides of every game between two distinct named players."""
    score_rows = []
    for row in run_sql(
        awkward_dir, render_cross_check_sql("distinct_games")
    ).to_pylist():
        white = row["white_name"]
        black = row["black_name"]
        month = f"{instant(row['end_time']):%Y-%m}"
        if white and black and white != black:
            points = {"white": 1.0, "draw": 0.5, "black": 0.0}[row["winner"]]
            score_rows += [
                (month, white, black, points),
                (month, black, white, 1 - points),
            ]
    return score_rows


def test_strengths_match_reference(spark, awkward_dir, scores):
    n_games = Counter(name for _, name, _, _ in scores)
    points = {
        name: sum(p for _, player, _, p in scores if player == name) for name in n_games
    }
    strength = dict.fromkeys(n_games, 1.0)
    for _ in range(20):
        denominator = {
            name: 2 / (player_strength + 1)
            for name, player_strength in strength.items()
        }
        for _, name, opponent, _ in scores:
            denominator[name] += 1 / (strength[name] + strength[opponent])
        strength = {name: (points[name] + 1) / denominator[name] for name in strength}

    expected = [
        (name, n_games[name], points[name], strength[name]) for name in strength
    ]
    assert_same_rows(
        collect_tuples(ratings.player_strengths(spark, awkward_dir)), expected
    )


@pytest.mark.parametrize(
    "model",
    [partial(strengths, iterations=4), monthly_ratings],
    ids=["strengths", "replay"],
)
def test_total_bytes_collected_stay_below_broadcast_threshold(
    spark, tmp_path, set_conf, model
):
    # Use long synthetic names so that a small number of rows produces a large table.
    rng, threshold = random.Random(0), 4_000_000
    names = [rng.randbytes(1_000).hex() for _ in range(1_000)]
    rows = [
        make_game(
            f"{month}-{i}",
            name,
            to_epoch_seconds(f"2024-0{month}-01"),
            opponent=rng.choice(names),
        )
        for month in range(1, 5)
        for i, name in enumerate(names)
    ]
    games = read_table(spark, write_input_tables(tmp_path, games=rows), "games")
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "1g"})
    broadcast_rows = collect_tuples(model(games))
    set_conf({"spark.sql.autoBroadcastJoinThreshold": str(threshold)})
    with metered(spark, tmp_path / "log") as metrics:
        shuffled_df = model(games)
    assert metrics["bytes_collected"] < threshold
    assert_same_rows(collect_tuples(shuffled_df), broadcast_rows)


def test_monthly_replay_matches_reference(spark, awkward_dir, scores):
    rating, expected = defaultdict(lambda: 1500.0), []
    for month in sorted({month for month, *_ in scores}):
        residuals = defaultdict(list)
        for _, name, opponent, points in (row for row in scores if row[0] == month):
            residuals[name].append(
                points - 1 / (1 + 10 ** ((rating[opponent] - rating[name]) / 400))
            )
        for name, values in residuals.items():
            rating[name] += min(20, 700 / len(values)) * sum(values)
            expected.append((name, month, len(values), rating[name]))

    assert_same_rows(
        collect_tuples(ratings.monthly_rating_replay(spark, awkward_dir)), expected
    )


def test_replay_preserves_inactive_player_ratings_without_reshuffling(spark, tmp_path):
    january_games = [make_game(i, f"p{i}", opponent=f"q{i}") for i in range(1_000)]
    later_games = [
        make_game(f"m{month}", end_time=to_epoch_seconds(f"2024-0{month}-01"))
        for month in (2, 3)
    ]
    later_games.append(
        make_game("back", "p0", to_epoch_seconds("2024-04-01"), "draw", opponent="p1")
    )
    with metered(spark, tmp_path / "one") as one_month_metrics:
        monthly_ratings(create_input_df(spark, "games", january_games))
    with metered(spark, tmp_path / "four") as four_month_metrics:
        ratings_df = monthly_ratings(
            create_input_df(spark, "games", january_games + later_games)
        )
    assert four_month_metrics["rows_shuffled"] - one_month_metrics[
        "rows_shuffled"
    ] < len(january_games)
    april_ratings = collect_tuples(
        ratings_df.filter("end_month = '2024-04'"), "player_name", "rating"
    )
    assert sorted(april_ratings) == [("p0", 1510.0), ("p1", 1510.0)]


def test_player_pools_handle_long_chain_star_and_isolated_nodes(spark):
    chain = [f"c{i:03}" for i in range(200)]
    random.Random(3).shuffle(chain)
    edges = [
        *zip(chain, (name.upper() for name in chain[1:])),
        *(("hub", f"leaf{i}") for i in range(300)),
        *[("Solo", None), ("Blank", ""), ("Self", "SELF")],
    ]
    games = create_input_df(
        spark,
        "games",
        [
            make_game(i, name, opponent=opponent)
            for i, (name, opponent) in enumerate(edges)
        ],
    )
    expected = [
        *((name, "c000", 200) for name in chain),
        *((name, "hub", 301) for name in ["hub", *(f"leaf{i}" for i in range(300))]),
        *((name, name, 1) for name in ("solo", "blank", "self")),
    ]
    assert_same_rows(collect_tuples(player_pools(games)), expected)
