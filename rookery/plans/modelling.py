"""Jobs that model win probability, accuracy and playing habits. All use deduplicated games."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.functions.results import won
from rookery.models import accuracy, form, sleep, time_of_day, winning
from rookery.plans.inputs import (
    read_daily_factors,
    new_versioned_dir,
    read_games_with_factors,
    resolve_training_cutoff,
    read_local_time_games,
)
from rookery.schemas import GAME_KEY
from rookery.scratch import stage
from rookery.sources.tables import read_table

SCORING_WINDOW_DAYS = 90


def win_probability_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learn_before: int | None = None,
) -> DataFrame:
    """Train and save a win probability model on games before the cutoff, then score the remaining games.

    The cutoff, `learn_before`, defaults to `SCORING_WINDOW_DAYS` days before the latest game.
    """
    model_columns = (
        "color",
        "my_rating",
        "opponent_rating",
        "time_class",
        won().alias("won"),
    )
    games = stage(read_games_with_factors(spark, data_dir, *model_columns))
    if learn_before is None:
        learn_before = (
            games.select(F.max("end_time")).first()[0] or 0
        ) - SCORING_WINDOW_DAYS * 86_400
    is_training_row = F.col("end_time") < learn_before
    model_path = new_versioned_dir(spark, output, "win_model")
    winning.train(games.filter(is_training_row)).save(model_path)
    return winning.score(
        games.filter(~is_training_row), PipelineModel.load(model_path)
    ).select(*GAME_KEY, "won", "p_win")


def adjusted_hour_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of the local hour on winning, controlling for which players play at that hour."""
    return time_of_day.estimate_hour_effects(
        read_local_time_games(spark, data_dir, "result")
    )


def playing_time_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into four groups by the local time of day they play, such as mornings or late at night."""
    return time_of_day.cluster_by_playing_time(
        read_local_time_games(spark, data_dir, "result")
    )


def sleep_effect_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the win rate difference between rested and short nights, with a bootstrap confidence interval."""
    return sleep.bootstrap_effect_interval(
        read_games_with_factors(spark, data_dir, "result")
    )


def player_sleep_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model the effect of sleep on each player's odds of winning, controlling for opponent rating."""
    return sleep.fit_player_models(
        read_games_with_factors(
            spark, data_dir, "result", "my_rating", "opponent_rating"
        )
    )


def accuracy_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each health factor's effect on accuracy per time class, controlling for rating and other factors."""
    return accuracy.factor_model(
        read_games_with_factors(
            spark, data_dir, "time_class", "my_rating", "my_accuracy"
        )
    )


def estimate_missing_accuracy(
    spark: SparkSession, data_dir: str, learn_before: int | None = None
) -> DataFrame:
    """Predict accuracy for unreviewed games, and for games after the training cutoff as a holdout set."""
    return accuracy.estimate_missing(
        read_table(spark, data_dir, "games"), resolve_training_cutoff(learn_before)
    )


def unusual_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods when a player deviates from their baseline, with the concurrent changes in health factors."""
    games = read_local_time_games(
        spark, data_dir, "result", "my_accuracy", "my_rating", "opponent_rating"
    )
    return form.detect_anomalous_periods(games, read_daily_factors(spark, data_dir))
