"""Streaming ingestion of monthly archives into the game store."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rookery.operators.normalize import to_time_class_array, flatten, is_loadable
from rookery.schemas import DEFAULT_TIME_CLASSES, GAME_LINEAGE_SCHEMA
from rookery.scratch import Workspace
from rookery.sources.responses import unnest_archives
from rookery.sources.store import GameStore
from rookery.streaming.job import StreamJob


class ArchiveIngest(StreamJob):
    """Upserts games from every valid response, without filtering months by the archive list or fetch log.

    The store tracks each game's source response, so a late-arriving stale response or a replayed batch
    never overwrites newer data.
    """

    def __init__(
        self, store: GameStore, time_classes: Iterable[str] = DEFAULT_TIME_CLASSES
    ):
        super().__init__(store.spark, store.folder)
        self._store = store
        self._time_classes = to_time_class_array(time_classes)

    def writer(self, archives: DataFrame) -> DataStreamWriter:
        loadable_games = unnest_archives(archives).filter(
            is_loadable(self._time_classes)
        )
        return flatten(loadable_games, carry=GAME_LINEAGE_SCHEMA.names).writeStream

    def write_batch(self, games: DataFrame, batch_id: int) -> None:
        with Workspace(self.spark) as workspace:
            self._store.upsert_newer_games(workspace.stage(games))

    def result(self) -> DataFrame:
        return self._store.games()
