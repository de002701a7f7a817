"""Predict win probability from ratings, colour, time class, local hour and daily health metrics."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.functions.results import MAX_RATING
from rookery.schemas import TIME_CLASSES


def _null_if_out_of_range(column: str, min_value: int, max_value: int) -> str:
    """Return a SQL expression that replaces values outside the inclusive range with null."""
    return f"if({column} BETWEEN {min_value} AND {max_value}, {column}, NULL)"


# Each feature is 0 for a baseline game, and missing values are imputed as 0.
_FEATURES = {
    "rating_lead": f"{_null_if_out_of_range('my_rating', 1, MAX_RATING)} - {_null_if_out_of_range('opponent_rating', 1, MAX_RATING)}",
    "first_move": "if(color = 'white', 1, 0) - if(color = 'black', 1, 0)",
    **{f"is_{name}": f"if(time_class = '{name}', 1, 0)" for name in TIME_CLASSES},
    "hour_sin": "sin(local_hour * pi() / 12)",
    "hour_cos": "cos(local_hour * pi() / 12)",
    "extra_sleep": f"{_null_if_out_of_range('sleep_hours', 2, 14)} - 7",
    "extra_pulse": f"{_null_if_out_of_range('resting_bpm', 30, 120)} - 60",
    "extra_steps": f"{_null_if_out_of_range('steps', 0, 60_000)} - 8000",
    "extra_caffeine": f"{_null_if_out_of_range('caffeine_mg', 0, 1_500)} - 150",
}

# Probabilities are rounded to hide floating-point noise caused by task completion order.
_DECIMAL_PLACES = 6


def train(games: DataFrame) -> PipelineModel:
    """Fit a logistic regression to games that include `won`, `local_hour` and the health metrics.

    Feature engineering is part of the pipeline, so a saved model can score games without this module.
    """
    features = ", ".join(
        f"double(coalesce({sql}, 0)) AS {name}" for name, sql in _FEATURES.items()
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {features} FROM __THIS__"),
        VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
        LogisticRegression(regParam=0.003),
    ]
    # Laplace smoothing: one win and one loss with all-zero features keep the fit defined with little or no data.
    prior = games.sparkSession.range(2, numPartitions=1).select(
        (F.col("id") == 1).alias("won")
    )
    training_data = games.unionByName(prior, allowMissingColumns=True)
    return Pipeline(stages=stages).fit(
        training_data.withColumn("label", F.col("won").cast("double"))
    )


def score(games: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the predicted win probability `p_win`, clipped to lie strictly between 0 and 1."""
    epsilon = 10.0**-_DECIMAL_PLACES
    probability = F.round(vector_to_array(F.col("probability"))[1], _DECIMAL_PLACES)
    p_win = F.least(F.greatest(probability, F.lit(epsilon)), F.lit(1 - epsilon))
    return model.transform(games).select(*games.columns, p_win.alias("p_win"))
