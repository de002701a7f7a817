"""Loading landed responses into the store, for all players at once.

Every load picks months, reads their good responses, merges the games and only then logs the months. So a
load that stops halfway has logged nothing it didn't store, and is simply run again. A month that has no
good response stays unlogged, and the next load tries it again.
"""

import logging
from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.operators.audit import preview_load
from rookery.operators.keys import lookup_join, deduplicate_games
from rookery.operators.months import (
    find_partial_months,
    pending_months,
    with_player_time_classes,
)
from rookery.operators.normalize import (
    TimeClasses,
    to_time_class_array,
    flatten,
    is_loadable,
)
from rookery.schemas import (
    DEFAULT_TIME_CLASSES,
    GAME_KEY,
    GAME_LINEAGE_SCHEMA,
    MONTH_KEY,
)
from rookery.scratch import stage
from rookery.sources.responses import parse_listed_months, unnest_archives
from rookery.sources.store import GameStore

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadSummary:
    """What a load did.

    `games_loaded` counts distinct games, and `games_added` those of them that the store didn't have. A month
    fails if it was due but had no good response. `failures` names each such month with its `cause`: `missing`,
    `http_error` or `unreadable`.
    """

    months_loaded: int
    months_failed: int
    games_loaded: int
    games_added: int
    games_stored: int
    failures: DataFrame = field(repr=False, compare=False)

    @property
    def months_pending(self) -> int:
        """The months that were due."""
        return self.months_loaded + self.months_failed

    @property
    def status(self) -> str:
        """`up_to_date` if no month was due; otherwise `complete`, `partial` or `failed`."""
        if not self.months_failed:
            return "complete" if self.months_loaded else "up_to_date"
        return "partial" if self.months_loaded else "failed"


@dataclass(frozen=True)
class LoadBatch:
    """The months that are due: their kept games, each with its month and origin, their log rows and failures."""

    months: DataFrame
    games: DataFrame
    fetches: DataFrame
    failures: DataFrame

    @classmethod
    def of(
        cls,
        months: DataFrame,
        archives: DataFrame,
        time_classes: TimeClasses,
        where: Column | None = None,
    ) -> Self:
        """Parse the responses for `months`, or those of them that pass `where`, once, and stage the result."""
        # Staging shows Spark how few the months are, so that it can leave the large bodies unshuffled.
        months = stage(months)
        responses = lookup_join(archives, months, MONTH_KEY, "inner").filter(
            F.lit(True) if where is None else where
        )
        elements = unnest_archives(responses).withColumn(
            "kept", is_loadable(time_classes)
        )
        stands_for_response = F.col("good") & (F.coalesce("game_index", F.lit(0)) == 0)
        wanted = elements.filter(F.col("kept") | stands_for_response)
        rows = stage(
            flatten(wanted, carry=["kept", "year", "month", *GAME_LINEAGE_SCHEMA.names])
        )
        fetches = rows.groupBy(*MONTH_KEY).agg(F.max("fetched_at").alias("fetched_at"))
        failed = preview_load(months.join(fetches, MONTH_KEY, "left_anti"), responses)
        failures = failed.select(*MONTH_KEY, F.col("status").alias("cause"))
        return cls(months, rows.filter("kept").drop("kept"), fetches, failures)

    def store_games(self, store: GameStore) -> int:
        """The first half of `commit`; it counts the new games. The latest fetched version wins, across loads too."""
        return store.upsert_newer_games(self.games)

    def commit(self, store: GameStore) -> LoadSummary:
        """Merge the games, then log the months. If no month is due, nothing is written."""
        n_due, n_loaded, n_games = _count_rows(
            self.months, self.fetches, deduplicate_games(self.games)
        )
        n_added = self.store_games(store) if n_due else 0
        if n_loaded:
            store.record_fetches(self.fetches)
        n_stored = store.games().count()
        summary = LoadSummary(
            n_loaded, n_due - n_loaded, n_games, n_added, n_stored, self.failures
        )
        logger.info("%s: %s", store.folder, summary)
        return summary


def plan_load(
    store: GameStore,
    lists: DataFrame,
    archives: DataFrame,
    *,
    players: Iterable[str] | None = None,
    time_classes: Iterable[str] = DEFAULT_TIME_CLASSES,
    run_time: datetime | None = None,
) -> LoadBatch:
    """The load that `ingest` would commit."""
    classes = to_time_class_array(time_classes)
    listed = parse_listed_months(_filter_players(lists, players))
    pending = pending_months(listed, store.fetch_log(), run_time or datetime.now(UTC))
    return LoadBatch.of(pending.select(*MONTH_KEY), archives, classes)


def ingest(
    store: GameStore,
    lists: DataFrame,
    archives: DataFrame,
    *,
    players: Iterable[str] | None = None,
    time_classes: Iterable[str] = DEFAULT_TIME_CLASSES,
    run_time: datetime | None = None,
) -> LoadSummary:
    """Load the listed months that aren't logged yet, and the current month, which may have grown.

    On an empty store that is every player's whole history. `players` defaults to all and `run_time`,
    which decides the current month, to now.
    """
    load = plan_load(
        store,
        lists,
        archives,
        players=players,
        time_classes=time_classes,
        run_time=run_time,
    )
    return load.commit(store)


def backfill(
    store: GameStore, lists: DataFrame, archives: DataFrame, players: DataFrame
) -> LoadSummary:
    """Load every listed month again, with the time classes that each player wants now.

    The log doesn't record classes, so `ingest` would skip logged months after a player adds one.
    """
    months = with_player_time_classes(parse_listed_months(lists), players)
    return LoadBatch.of(months, archives, F.col("time_classes")).commit(store)


def reload_partial_months(
    store: GameStore,
    archives: DataFrame,
    *,
    players: Iterable[str] | None = None,
    time_classes: Iterable[str] = DEFAULT_TIME_CLASSES,
    run_time: datetime | None = None,
) -> DataFrame:
    """Load later responses for past months that were logged before they ended, which `ingest` passes over.

    Returns one row per such month: whether it was `reloaded`, its `fetched_at` now, and `n_recovered`,
    the number of its games that the store didn't have.
    """
    classes = to_time_class_array(time_classes)
    months = find_partial_months(
        _filter_players(store.fetch_log(), players), run_time or datetime.now(UTC)
    )
    is_later = F.col("fetched_at") > F.col("logged_at")
    load = LoadBatch.of(
        months.withColumnRenamed("fetched_at", "logged_at"), archives, classes, is_later
    )

    unknown = deduplicate_games(load.games, "year", "month").join(
        deduplicate_games(store.games()), GAME_KEY, "left_anti"
    )
    recovered = unknown.groupBy(*MONTH_KEY).count()
    # Staged now, because it compares with the store as it is before the merge.
    report = stage(
        load.months.join(load.fetches, MONTH_KEY, "left")
        .join(recovered, MONTH_KEY, "left")
        .select(
            *MONTH_KEY,
            F.col("fetched_at").isNotNull().alias("reloaded"),
            F.coalesce("fetched_at", "logged_at").alias("fetched_at"),
            F.coalesce("count", F.lit(0)).alias("n_recovered"),
        )
    )
    load.commit(store)
    return report


def _count_rows(*tables: DataFrame) -> list[int]:
    """The number of rows of each table, from one job."""
    numbered = reduce(
        DataFrame.union,
        (table.select(F.lit(i).alias("table")) for i, table in enumerate(tables)),
    )
    counts = dict(numbered.groupBy("table").count().collect())
    return [counts.get(i, 0) for i in range(len(tables))]


def _filter_players(rows: DataFrame, players: Iterable[str] | None) -> DataFrame:
    if players is None:
        return rows
    return rows.filter(
        F.col("username").isin([players] if isinstance(players, str) else list(players))
    )
