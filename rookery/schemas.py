"""Explicit schemas, key columns and allowed values. The library never infers a schema from data."""

from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
TINYINT = ByteType()
INT = IntegerType()
BIGINT = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas` followed by `columns`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# All supported time classes, and the subset that is ingested by default.
TIME_CLASSES = ("rapid", "blitz", "bullet", "daily")
DEFAULT_TIME_CLASSES = ("rapid", "blitz")

# Health metric columns in the daily_factors table.
FACTORS = ("sleep_hours", "resting_bpm", "steps", "caffeine_mg")

# A game between two tracked players has one row per player, so game_id alone is not unique.
GAME_KEY = ["username", "game_id"]
MONTH_KEY = ["username", "year", "month"]
DAY_KEY = ["username", "local_day"]
# Ratings are tracked per time class, so each class has its own series.
SERIES_KEY = ["username", "time_class"]
# Sort order for a player's games; game_id breaks ties between games that end in the same second.
GAME_ORDER = ["end_time", "game_id"]

GAMES_SCHEMA = build_schema(
    game_id=TEXT,
    username=TEXT,
    color=TEXT,
    opponent=TEXT,
    my_rating=INT,
    opponent_rating=INT,
    result=TEXT,
    result_detail=TEXT,
    time_class=TEXT,
    time_control=TEXT,
    end_time=BIGINT,
    end_datetime=TEXT,
    hour_of_day=TINYINT,
    day_of_week=TINYINT,
    eco_code=TEXT,
    num_moves=INT,
    my_accuracy=FLOAT,
    opponent_accuracy=FLOAT,
    pgn=TEXT,
    fen=TEXT,
)

# Source lineage of an ingested game. Of two versions of a game, the one with the greater lineage tuple is newer.
GAME_LINEAGE_SCHEMA = build_schema(fetched_at=BIGINT, archive_id=BIGINT, game_index=INT)

# The subset of game columns that result-tracking streams need to keep as state.
GAME_RESULTS_SCHEMA = build_schema(
    username=TEXT, game_id=TEXT, end_time=BIGINT, result=TEXT
)

FETCH_LOG_SCHEMA = build_schema(username=TEXT, year=INT, month=INT, fetched_at=BIGINT)

TABLE_SCHEMAS = {
    "tracked_players": build_schema(
        username=TEXT, time_zone=TEXT, time_classes=ArrayType(TEXT)
    ),
    "archive_lists": build_schema(
        list_id=BIGINT, username=TEXT, fetched_at=BIGINT, http_status=INT, body=TEXT
    ),
    "monthly_archives": build_schema(
        archive_id=BIGINT,
        username=TEXT,
        year=INT,
        month=INT,
        fetched_at=BIGINT,
        http_status=INT,
        body=TEXT,
    ),
    "game_payloads": build_schema(
        payload_id=BIGINT, username=TEXT, received_at=TIMESTAMP, payload=TEXT
    ),
    "games": GAMES_SCHEMA,
    "incoming_games": build_schema(build_schema(arrival_id=BIGINT), GAMES_SCHEMA),
    "fetch_log": FETCH_LOG_SCHEMA,
    "daily_factors": build_schema(
        entry_id=BIGINT,
        username=TEXT,
        local_day=DATE,
        sleep_hours=DOUBLE,
        resting_bpm=INT,
        steps=INT,
        caffeine_mg=INT,
    ),
    "sleep_logs": build_schema(
        sleep_id=BIGINT,
        username=TEXT,
        fell_asleep=TIMESTAMP,
        woke_up=TIMESTAMP,
        device=TEXT,
    ),
    "heart_readings": build_schema(
        reading_id=BIGINT, username=TEXT, measured_at=TIMESTAMP, bpm=INT
    ),
}
