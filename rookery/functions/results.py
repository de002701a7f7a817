"""Game result expressions and the aggregations shared by most reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The service's result codes that indicate a draw.
DRAW_CODES = (
    "agreed",
    "repetition",
    "stalemate",
    "insufficient",
    "50move",
    "timevsinsufficient",
    "draw",
)

# Upper bound for a valid rating.
MAX_RATING = 4_000

COUNT_COLUMNS = ("n_games", "wins", "losses", "draws")
_RESULT_BY_COUNT_COLUMN = {"wins": "win", "losses": "loss", "draws": "draw"}


def result_from_code(code: Column) -> Column:
    """Map a side's result code to `win`, `draw` or `loss`. Unknown and null codes map to `loss`."""
    return (
        F.when(code == "win", "win")
        .when(code.isin(*DRAW_CODES), "draw")
        .otherwise("loss")
    )


def won() -> Column:
    """Return whether the player won the game."""
    return F.col("result") == "win"


def valid_rating_or_null(col_name: str) -> Column:
    """Null out missing and out-of-range ratings so that they cannot skew a regression."""
    return F.when(F.col(col_name).between(1, MAX_RATING), F.col(col_name))


def rating_difference() -> Column:
    """Return the player's rating minus the opponent's; null unless both are known."""
    my_rating = F.col("my_rating")
    opponent_rating = F.col("opponent_rating")
    return F.when((my_rating > 0) & (opponent_rating > 0), my_rating - opponent_rating)


def expected_points(rating_diff: Column) -> Column:
    """Return the Elo expected score, from 0 to 1, of a player rated `rating_diff` above the opponent."""
    return 1 / (1 + F.pow(10.0, -rating_diff / 400))


def count_aggs(*col_names: str) -> list[Column]:
    """Build game count aggregations for the given `COUNT_COLUMNS`, defaulting to all four."""
    return [
        _count_agg(col_name).alias(col_name) for col_name in col_names or COUNT_COLUMNS
    ]


def sum_aggs(*col_names: str) -> list[Column]:
    """Build sum aggregations for the given columns, preserving their names."""
    return [F.sum(col_name).alias(col_name) for col_name in col_names]


def win_rate(n_games_col: str = "n_games") -> Column:
    """Compute the win rate from the count columns. Draws are included in the denominator."""
    return F.try_divide("wins", n_games_col).alias("win_rate")


def accuracy_partial_aggs() -> list[Column]:
    """Build partial accuracy aggregations that can be rolled up before applying `mean_accuracy`."""
    return [
        F.count("my_accuracy").alias("n_reviewed"),
        F.sum("my_accuracy").alias("accuracy_sum"),
    ]


def mean_accuracy() -> Column:
    """Aggregate the `accuracy_partial_aggs` columns into a mean; null if no game has an accuracy."""
    return F.try_divide(F.sum("accuracy_sum"), F.sum("n_reviewed"))


def _count_agg(col_name: str) -> Column:
    return (
        F.count("*")
        if col_name == "n_games"
        else F.count_if(F.col("result") == _RESULT_BY_COUNT_COLUMN[col_name])
    )
