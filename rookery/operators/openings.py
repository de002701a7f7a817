"""Opening frequency and win rate statistics.

Window functions here run over rows already aggregated by opening code, of which there are about 500.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookery.functions import pgn, times
from rookery.functions.results import count_aggs, sum_aggs, win_rate
from rookery.operators.keys import deduplicate_games
from rookery.operators.selection import filter_by_values

# Minimum games for an opening to be listed, and for its win rate to be reliable enough to rank.
MIN_LISTED_GAMES = 5
MIN_RANKED_GAMES = 10
# Lengths of the most-played list and of the best and worst lists.
N_MOST_PLAYED = 10
N_RANKED = 5


def ranking_order(ranking: str) -> list[Column]:
    """Return the sort order for `most_played`, `best` or `worst`. Ties are broken by most games, then opening code."""
    win_rate_order = {
        "most_played": [],
        "best": [F.desc("win_rate")],
        "worst": [F.asc("win_rate")],
    }[ranking]
    return [*win_rate_order, F.desc("n_games"), F.asc("eco_code")]


def opening_stats(
    games: DataFrame, min_games: int = MIN_LISTED_GAMES, time_class: str | None = None
) -> DataFrame:
    """Aggregate games, wins, mean accuracy and mean move count per opening code, most played first."""
    avg_aggs = F.avg("my_accuracy").alias("avg_my_accuracy"), F.avg("num_moves").alias(
        "avg_moves"
    )
    stats = _compute_win_rates(
        filter_by_values(games, time_class=time_class),
        ["eco_code"],
        min_games,
        *avg_aggs
    )
    return stats.orderBy(*ranking_order("most_played"))


def get_most_played(
    games: DataFrame, n: int = N_MOST_PLAYED, min_games: int = MIN_LISTED_GAMES
) -> DataFrame:
    """Return the `n` openings with the most games."""
    return opening_stats(games, min_games).limit(n)


def get_best(
    games: DataFrame, n: int = N_RANKED, min_games: int = MIN_RANKED_GAMES
) -> DataFrame:
    """Return the `n` openings with the highest win rate."""
    return opening_stats(games, min_games).orderBy(*ranking_order("best")).limit(n)


def get_worst(
    games: DataFrame, n: int = N_RANKED, min_games: int = MIN_RANKED_GAMES
) -> DataFrame:
    """Return the `n` openings with the lowest win rate."""
    return opening_stats(games, min_games).orderBy(*ranking_order("worst")).limit(n)


def get_best_and_worst_per_player(
    games: DataFrame, n: int = N_RANKED, min_games: int = MIN_RANKED_GAMES
) -> DataFrame:
    """Return each player's `best` and `worst` openings. The lists can overlap if the player has few openings."""
    rank_exprs = {
        ranking: F.row_number().over(
            Window.partitionBy("username").orderBy(*ranking_order(ranking))
        )
        for ranking in ("best", "worst")
    }
    stat_cols = ["eco_code", "n_games", "wins", "win_rate"]
    return (
        _compute_win_rates(games, ["username", "eco_code"], min_games)
        .withColumns(rank_exprs)
        .unpivot(["username", *stat_cols], list(rank_exprs), "ranking", "place")
        .filter(F.col("place") <= n)
        .select("username", "ranking", "place", *stat_cols)
    )


def compute_monthly_trends(games: DataFrame) -> DataFrame:
    """Compute each opening's monthly win rate and share of games, along with its share in the previous month.

    `previous_share` is null if the previous month has no known openings. Duplicate games are counted once.
    """
    month = times.epoch_to_month_number(F.col("end_time")).alias("month")
    unique_games = deduplicate_games(
        _filter_known_openings(games), month, "eco_code", "result"
    )
    monthly_counts = unique_games.groupBy("month", "eco_code").agg(
        *count_aggs("n_games", "wins")
    )

    # Also emit each count under the following month to avoid a self-join.
    stacked_counts = monthly_counts.selectExpr(
        "eco_code",
        "stack(2, month, n_games, wins, 0L, month + 1, 0L, 0L, n_games) AS (month, n_games, wins, n_before)",
    )
    month_window = Window.partitionBy("month")
    return (
        stacked_counts.groupBy("month", "eco_code")
        .agg(*sum_aggs("n_games", "wins", "n_before"))
        .select(
            times.month_label(F.col("month")).alias("end_month"),
            "eco_code",
            "n_games",
            win_rate(),
            F.try_divide("n_games", F.sum("n_games").over(month_window)).alias("share"),
            F.try_divide("n_before", F.sum("n_before").over(month_window)).alias(
                "previous_share"
            ),
        )
        .filter(F.col("n_games") > 0)
    )


def fill_missing_opening_codes(games: DataFrame) -> DataFrame:
    """Fill missing opening codes from the PGN. `origin` is `stored`, `pgn` or `none`."""
    stored_code = F.col("eco_code")
    pgn_code = pgn.opening_from_tag(F.col("pgn"))
    origin = (
        F.when(stored_code.isNotNull(), "stored")
        .when(pgn_code.isNotNull(), "pgn")
        .otherwise("none")
    )
    return games.withColumns(
        {"origin": origin, "eco_code": F.coalesce(stored_code, pgn_code)}
    )


def build_move_tree(
    games: DataFrame, depth: int = 6, min_games: int = MIN_LISTED_GAMES
) -> DataFrame:
    """Aggregate results by colour and opening line of 1 to `depth` half-moves. Duplicate games are counted once."""
    with_moves = deduplicate_games(
        games, "color", "result", pgn.opening_moves(F.col("pgn"), depth).alias("moves")
    )
    half_moves = with_moves.select(
        "color", "result", "moves", F.posexplode_outer("moves").alias("index", "move")
    )
    ply = F.col("index") + 1
    return (
        half_moves.filter(ply.isNotNull())
        .groupBy(
            "color",
            F.array_join(F.slice("moves", 1, ply), " ").alias("line"),
            ply.alias("depth"),
        )
        .agg(*count_aggs())
        .filter(F.col("n_games") >= min_games)
    )


def _filter_known_openings(games: DataFrame) -> DataFrame:
    return games.filter(F.col("eco_code").isNotNull())


def _compute_win_rates(
    games: DataFrame, group_cols: list[str], min_games: int, *extra_aggs: Column
) -> DataFrame:
    grouped = (
        _filter_known_openings(games)
        .groupBy(*group_cols)
        .agg(*count_aggs("n_games", "wins"), *extra_aggs)
    )
    return grouped.filter(F.col("n_games") >= min_games).select("*", win_rate())
