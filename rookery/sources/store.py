"""The game store: ingested games and a fetch log of the monthly archives they were loaded from."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookery import files
from rookery.operators.keys import lookup_join
from rookery.operators.selection import within_dates
from rookery.schemas import (
    FETCH_LOG_SCHEMA,
    GAME_KEY,
    GAME_LINEAGE_SCHEMA,
    GAMES_SCHEMA,
    INT,
    MONTH_KEY,
    build_schema,
)
from rookery.scratch import Workspace
from rookery.sources.partitioned import (
    INCOMING_DIR,
    WITHDRAWN_DIR,
    PartitionedTable,
    Partitioning,
    partition_by_epoch_month,
)


class GameStore:
    """Two Parquet tables under `data_dir`, each of which reads as empty until it is first written.

    `games/` is partitioned by the month in which a game ended, so a load rewrites only the partitions with
    updated games. `fetch_log/` is partitioned by year. Both are sorted by player within each file.

    For a large store, set `player_buckets` on the first write; the value is persisted. Each month is then
    subpartitioned by a hash of the username, so updating a game rewrites only its bucket.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, player_buckets: int | None = None
    ):
        self.spark = spark
        self.folder = str(data_dir)
        self._buckets_note = f"{data_dir}/_player_buckets"
        self._key_note = f"{data_dir}/_unique_key"
        self._n_buckets = int(
            files.read_text_file(spark, self._buckets_note) or player_buckets or 1
        )
        if player_buckets not in (None, self._n_buckets):
            raise ValueError(
                f"The store in {data_dir} has {self._n_buckets} player buckets, not {player_buckets}."
            )
        by_bucket = Partitioning(
            "player_bucket",
            INT,
            lambda: F.pmod(F.hash("username"), F.lit(self._n_buckets)),
        )
        self._games = PartitionedTable(
            spark,
            f"{data_dir}/games",
            build_schema(GAMES_SCHEMA, GAME_LINEAGE_SCHEMA),
            partition_by_epoch_month("end_time"),
            subpartitioning=by_bucket if self._n_buckets > 1 else None,
        )
        self._log = PartitionedTable(
            spark, f"{data_dir}/fetch_log", FETCH_LOG_SCHEMA, Partitioning("year", INT)
        )

    def exists(self) -> bool:
        """Return whether any game or fetch log row has been written."""
        return self._games.exists() or self._log.exists()

    def games(
        self, start_date: str | None = None, end_date: str | None = None
    ) -> DataFrame:
        """Read the stored games. Date bounds (see `within_dates`) also prune month partitions."""
        partition_filter = F.lit(True)
        if start_date is not None:
            partition_filter &= F.col("end_month") >= start_date[: len("YYYY-MM")]
        if end_date is not None:
            partition_filter &= F.col("end_month") <= f"{end_date}Z"
        return self._games.read(
            partition_filter & within_dates(start_date, end_date)
        ).select(*GAMES_SCHEMA.names)

    def fetch_log(self) -> DataFrame:
        """Read the current fetch log."""
        return self._log.read()

    def adopt(
        self, games: DataFrame | None = None, log: DataFrame | None = None
    ) -> None:
        """Bootstrap the store from external tables. Tables that already exist are left unchanged."""
        if games is not None and not self._games.exists():
            self.save_games(games)
        if log is not None and not self._log.exists():
            self.save_fetch_log(log)

    def save_games(self, games: DataFrame) -> None:
        """Overwrite the games table with these rows, without deduplicating."""
        self._take_notes(unique_key=[])
        self._games.overwrite(_with_lineage(games))

    def save_fetch_log(self, log: DataFrame) -> None:
        """Overwrite the fetch log with these rows, without deduplicating."""
        self._log.overwrite(log)

    def upsert_games(
        self,
        games: DataFrame,
        version: Sequence[str] = (),
        key: Sequence[str] = tuple(GAME_KEY),
    ) -> int:
        """Upsert a batch, deduplicate the whole store on `key`, and return the number of new keys.

        An incoming row replaces the entire stored row, nulls included; among incoming rows the highest `version`
        wins. With `key=["game_id"]`, a game between two tracked players keeps only one player's row, with ties
        going to the username that sorts last.
        """
        return self._merge(
            _with_lineage(games), key, [INCOMING_DIR, *version, "username"]
        )

    def upsert_newer_games(self, games: DataFrame) -> int:
        """Upsert games that have lineage columns, and return the number of games inserted.

        A stored game from the same or a later response is not overwritten.
        """
        return self._merge(
            games, GAME_KEY, [*GAME_LINEAGE_SCHEMA.names, ~F.col(INCOMING_DIR)]
        )

    def record_fetches(self, fetches: DataFrame) -> None:
        """Upsert the fetch log rows for these months."""
        self._log.upsert(fetches, MONTH_KEY, [INCOMING_DIR, "fetched_at"])

    def rename_players(self, renames: DataFrame) -> None:
        """Rename each `username` to `new_name` in the games, then the fetch log. Renames must not be chained.

        On a game key collision, the row already under the new name wins, or else the one whose old name sorts
        first. For log rows, the latest wins. Rows are inserted under the new name before they are deleted under
        the old one, so an interrupted run loses no data and is safe to retry.
        """
        with Workspace(self.spark) as workspace:
            renames = workspace.stage(renames)
            games, log = (
                workspace.stage(
                    lookup_join(table.read(), renames, ["username"], "inner")
                )
                for table in (self._games, self._log)
            )
            username_rank = F.row_number().over(
                Window.partitionBy("new_name", "game_id").orderBy("username")
            )
            deduped_games = games.withColumn("choice", username_rank).filter(
                "choice = 1"
            )
            self._merge(
                deduped_games.withColumn("username", F.col("new_name")),
                GAME_KEY,
                [~F.col(INCOMING_DIR)],
            )
            self._games.upsert(games.withColumn(WITHDRAWN_DIR, F.lit(True)), GAME_KEY)
            self._log.upsert(
                log.withColumn("username", F.col("new_name")), MONTH_KEY, ["fetched_at"]
            )
            self._log.upsert(log.withColumn(WITHDRAWN_DIR, F.lit(True)), MONTH_KEY)

    def compact(self, months: Collection[str]) -> None:
        """Compact the small files left by repeated appends in these month partitions (YYYY-MM) of the games table."""
        self._games.overwrite_partitions(self._games.read(self._games.within(months)))

    def _merge(
        self, games: DataFrame, key: Sequence[str], precedence: Sequence[str | Column]
    ) -> int:
        """Upsert games. Only a save can add duplicates, so only the first merge after one checks all stored keys."""
        unique_key = files.read_text_file(self.spark, self._key_note).split()
        is_unique = bool(unique_key) and set(unique_key) <= set(key)
        self._take_notes(key if is_unique else [])
        n_inserted = self._games.upsert(
            games, key, precedence, collapse_repeats=not is_unique
        )
        self._take_notes(key)
        return n_inserted

    def _take_notes(self, unique_key: Sequence[str]) -> None:
        for path, text in (
            (self._buckets_note, str(self._n_buckets)),
            (self._key_note, " ".join(unique_key)),
        ):
            if files.read_text_file(self.spark, path) != text:
                files.write_text_file(self.spark, path, text)


def _with_lineage(games: DataFrame) -> DataFrame:
    """Add missing lineage columns as nulls, which ranks these games below those from any landed response."""
    missing_fields = [
        field for field in GAME_LINEAGE_SCHEMA if field.name not in games.columns
    ]
    return games.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
    )
