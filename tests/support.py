"""Test data builders and assertion helpers. All players and games are synthetic."""

import json
import math
import uuid
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from rookery.plans.cross_checks import render_cross_check_sql
from rookery.schemas import TABLE_SCHEMAS

ABSENT = object()


def to_epoch_seconds(iso_timestamp: str) -> int:
    """Convert an ISO 8601 timestamp, interpreted as UTC, to epoch seconds."""
    return int(datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC).timestamp())


NEW_YEAR_EPOCH = to_epoch_seconds("2024-01-01")


def instant(seconds: float) -> datetime:
    return datetime.fromtimestamp(seconds, UTC)


def make_game(
    game_id, username="Ada", end_time=NEW_YEAR_EPOCH, result="win", **overrides
) -> dict:
    """Build a stored game record with calendar columns derived from `end_time`."""
    end_datetime = instant(end_time)
    return {
        "game_id": str(game_id),
        "username": username,
        "color": "white",
        "opponent": "Bo",
        "my_rating": 1500,
        "opponent_rating": 1480,
        "result": result,
        "result_detail": {"win": "win", "loss": "resigned", "draw": "agreed"}[result],
        "time_class": "rapid",
        "time_control": "600",
        "end_time": end_time,
        "end_datetime": end_datetime.isoformat(),
        "hour_of_day": end_datetime.hour,
        "day_of_week": end_datetime.weekday(),
        "eco_code": "B20",
        "num_moves": 3,
        "my_accuracy": 80.0,
        "opponent_accuracy": 72.5,
        "pgn": '[Date "2024.01.01"]\n\n1. e4 c5 2. Nf3 d6 3. d4 1-0',
        "fen": "8/8/8/8/8/8/8/K6k w - - 0 1",
        **overrides,
    }


def make_raw_game(game_id=101, **overrides) -> dict:
    """Build the raw payload for `make_game(game_id)`. Fields set to ABSENT are omitted."""
    stored_game = make_game(game_id)
    fields = {
        "url": f"https://example.org/game/live/{game_id}",
        "eco": "https://example.org/openings/B20-Sicilian",
        **{
            name: stored_game[name]
            for name in ("pgn", "fen", "time_class", "time_control", "end_time")
        },
        "white": {"username": "ADA", "rating": 1500, "result": "win"},
        "black": {"username": "Bo", "rating": 1480, "result": "resigned"},
        "accuracies": {"white": 80.0, "black": 72.5},
        **overrides,
    }
    return {name: value for name, value in fields.items() if value is not ABSENT}


def make_archive(
    archive_id,
    games,
    username="Ada",
    year=2024,
    month=1,
    fetched_at=to_epoch_seconds("2024-06-01"),
    status=200,
) -> dict:
    """Build a monthly archive response. `games` is a list of raw games or the response body itself."""
    body = json.dumps({"games": games}) if isinstance(games, list) else games
    month_key = {"username": username, "year": year, "month": month}
    return {
        "archive_id": archive_id,
        **month_key,
        "fetched_at": fetched_at,
        "http_status": status,
        "body": body,
    }


def make_archive_list(list_id, months, username="Ada", status=200) -> dict:
    """Build an archive list response. `months` is a list of (year, month) pairs or the response body itself."""
    if isinstance(months, list):
        months = json.dumps(
            {"archives": [f"https://example.org/games/{y}/{m:02}" for y, m in months]}
        )
    return {
        "list_id": list_id,
        "username": username,
        "fetched_at": 1,
        "http_status": status,
        "body": months,
    }


def make_fetch_log_entry(
    year, month, fetched_at=to_epoch_seconds("2024-06-01"), username="Ada"
) -> dict:
    return {
        "username": username,
        "year": year,
        "month": month,
        "fetched_at": fetched_at,
    }


def create_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame with the schema of input table `table_name`. Missing columns are null."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_input_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Append a Parquet file to each of the given input tables under `folder`."""
    for table_name, rows in tables.items():
        path = folder / f"{table_name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        # Write to a name that Spark ignores, then rename, so a running stream never reads a partial file.
        pq.write_table(_to_arrow_table(table_name, rows), path / "_landing")
        (path / "_landing").rename(path / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, preserving row order."""
    return [tuple(row[name] for name in columns or df.columns) for row in records(df)]


def list_parquet_files(folder) -> set[Path]:
    return set(Path(folder).rglob("*.parquet"))


def run_sql(data_dir, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables present in `data_dir`."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    df: DataFrame, job: str, data_dir, ordered: bool = False
) -> None:
    """Assert that `df` has the same columns, types and rows as the result of the job's cross-check SQL."""
    actual = df.toArrow()
    expected = run_sql(data_dir, render_cross_check_sql(job))
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert (
            pa.types.is_nested(expected_field.type)
            or actual_field.type == expected_field.type
        ), actual_field.name
    assert_same_rows(
        *(
            [tuple(row.values()) for row in table.to_pylist()]
            for table in (actual, expected)
        ),
        ordered,
    )


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], ordered: bool = False, tolerance=1e-9
) -> None:
    assert len(actual) == len(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float columns first so that floating-point error cannot reorder rows."""
    return [repr(v) for v in row if not isinstance(v, float)], [
        round(v, 6) for v in row if isinstance(v, float)
    ]


def _to_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))
