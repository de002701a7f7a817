"""PGN parsing for half-moves, clock times, colours and results. Duplicate games are counted once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.functions import pgn
from rookery.functions.evaluation import evaluate_once
from rookery.operators.keys import drop_exact_duplicates, deduplicate_games
from rookery.schemas import GAME_KEY

# Base seconds per side, with or without an increment: 600 or 180+2.
_TIME_CONTROL_PATTERN = r"\A([0-9]{1,9})(?:\+([0-9]{1,9}))?\z"


def parse_half_moves(games: DataFrame) -> DataFrame:
    """Return one row per game and `ply`, with the `move` as written, the mover's remaining time and the time spent.

    Time spent is the mover's previous clock, plus the increment, minus the clock after the move. It is null if
    either clock is missing or the time control has no base time. Moves are zipped with the previous clocks
    within each game's row, so they are never shuffled.
    """
    base, increment = (
        F.regexp_extract("time_control", _TIME_CONTROL_PATTERN, group).try_cast(
            "double"
        )
        for group in (1, 2)
    )
    time_control_cols = base.alias("base"), F.when(
        base.isNotNull(), F.coalesce(increment, F.lit(0.0))
    ).alias("increment")
    unique_games = drop_exact_duplicates(
        games.select(*GAME_KEY, "color", "time_control", "pgn"), GAME_KEY
    )
    with_moves = unique_games.select(
        *GAME_KEY,
        "color",
        *time_control_cols,
        evaluate_once(pgn.annotated_moves(F.col("pgn")).alias("moves")),
    )
    with_clocks = with_moves.select(
        "*", evaluate_once(F.transform("moves", pgn.clock_after).alias("clock_seconds"))
    )

    previous_clocks = F.slice(
        F.concat(F.array("base", "base"), "clock_seconds"), 1, F.size("moves")
    ).alias("before")
    turns = F.posexplode(F.arrays_zip("moves", "clock_seconds", previous_clocks)).alias(
        "index", "turn"
    )
    return with_clocks.select(*GAME_KEY, "color", "increment", turns).select(
        *GAME_KEY,
        (F.col("index") + 1).alias("ply"),
        pgn.strip_annotations(F.col("turn.moves")).alias("move"),
        ((F.col("index") % 2 == 0) == (F.col("color") == "white")).alias("is_mine"),
        "turn.clock_seconds",
        (F.col("turn.before") + F.col("increment") - F.col("turn.clock_seconds")).alias(
            "seconds_spent"
        ),
    )


def verify_results(games: DataFrame) -> DataFrame:
    """Reconcile each game's stored colour and result with its PGN tags, returning both versions and a `verdict`.

    Ingestion defaults to black for an unrecognised name and to a loss for an unknown result code. This check
    shows where those defaults were wrong.
    """
    pgn_text = F.col("pgn")
    player = F.lower("username")
    plays_white, plays_black = (
        F.lower(pgn.tag_value(pgn_text, side)) == player for side in ("White", "Black")
    )
    color_from_tags = (
        F.when(plays_white, "white").when(plays_black, "black").alias("text_color")
    )

    text_color = F.col("text_color")
    text_result = F.col("text_result")
    score = F.col("score")
    is_win = (score == "1-0") == (F.coalesce(text_color, "color") == "white")
    result_from_tags = F.when(score == "1/2-1/2", "draw").when(
        score.isin("1-0", "0-1"), F.when(is_win, "win").otherwise("loss")
    )
    status = (
        F.when(text_color != F.col("color"), "color_differs")
        .when(text_result != F.col("result"), "result_differs")
        .when(text_color.isNull() | text_result.isNull(), "unconfirmed")
        .otherwise("confirmed")
    )
    with_tags = deduplicate_games(
        games,
        "color",
        "result",
        color_from_tags,
        pgn.tag_value(pgn_text, "Result").alias("score"),
    )
    return (
        with_tags.withColumn("text_result", result_from_tags)
        .withColumn("verdict", status)
        .drop("score")
    )
