"""Rating forecasts. Each rating series is first aggregated to one row per month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookery.functions import times
from rookery.operators.ratings import closing_rating, get_rated_games
from rookery.schemas import SERIES_KEY
from rookery.scratch import checkpoint

# Weight of the pooled quantiles in each group's interval, as an equivalent number of monthly changes.
_PRIOR_CHANGES = 25
# Fallback lower, median and upper changes, used when no series has two active months yet.
_DEFAULT_CHANGES = [-30.0, 0.0, 30.0]


def forecast_next_month(games: DataFrame, coverage: float = 0.8) -> DataFrame:
    """Forecast each series' rating after its next active month, with a prediction interval at level `coverage`.

    Ratings approximate a random walk whose variance grows with the number of games. Series are therefore
    bucketed by log2 of their games per active month, and the forecast adds the median and outer quantiles
    of all past month-over-month changes in that bucket. These are shrunk towards the pooled quantiles of all
    series, more strongly for buckets with fewer observations.
    """
    month_window = Window.partitionBy(*SERIES_KEY).orderBy("month")
    monthly_df = checkpoint(
        get_rated_games(games)
        .groupBy(
            *SERIES_KEY, times.epoch_to_month_number(F.col("end_time")).alias("month")
        )
        .agg(F.count("*").alias("n_games"), closing_rating().alias("last_rating"))
        .select(
            *SERIES_KEY,
            "last_rating",
            F.floor(F.log2(F.avg("n_games").over(month_window))).alias("pace"),
            (F.lead("last_rating").over(month_window) - F.col("last_rating")).alias(
                "next_change"
            ),
        )
    )
    # Rating changes are integers, so the exact percentile only needs a small histogram.
    tail_probability = (1 - coverage) / 2
    quantiles = F.percentile(
        "next_change", [tail_probability, 0.5, 1 - tail_probability]
    )
    # One row per log2 bucket, so fewer than 64 rows regardless of the number of games.
    pace_stats_df = monthly_df.groupBy("pace").agg(
        quantiles.alias("own"), F.count("next_change").alias("n_changes")
    )
    pooled_expr = F.coalesce(
        monthly_df.agg(quantiles).scalar(), F.lit(_DEFAULT_CHANGES)
    )
    weight = F.col("n_changes") / (F.col("n_changes") + _PRIOR_CHANGES)
    bucket_quantiles = F.coalesce("own", "pooled")
    pooled_quantiles = F.col("pooled")

    low, median, high = (
        F.col("last_rating")
        + (weight * bucket_quantiles[i] + (1 - weight) * pooled_quantiles[i])
        for i in range(3)
    )
    return (
        monthly_df.filter(F.col("next_change").isNull())
        .join(F.broadcast(pace_stats_df), "pace")
        .withColumn("pooled", pooled_expr)
        .select(
            *SERIES_KEY,
            "last_rating",
            median.alias("forecast"),
            low.alias("low"),
            high.alias("high"),
        )
    )
