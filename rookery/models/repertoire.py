"""Recommend openings using item-based collaborative filtering over player repertoires."""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookery.frames import empty_table
from rookery.operators.keys import salted_lookup_join, deduplicate_games
from rookery.operators.series import Series
from rookery.schemas import BIGINT, DOUBLE, TEXT, build_schema
from rookery.scratch import checkpoint, stage

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The affinity matrix is computed in tiles of about this many cells: all codes by as many candidates as fit.
# Tiles are collected and broadcast one at a time. The standard 500 ECO codes fit in a single tile.
TILE_CELLS = 4_000_000

# Weights and affinities use fixed-point scaling. This keeps their sums exact, so the recommendations don't
# depend on how players are partitioned.
_WEIGHT_SCALE = 1_000
_AFFINITY_SCALE = 1_000_000

_CANDIDATES_SCHEMA = build_schema(username=TEXT, code=BIGINT, score=DOUBLE)


def recommend_openings(games: DataFrame, n: int = 5) -> DataFrame:
    """Return each player's top `n` unplayed openings, ranked by affinity to the openings they play.

    The affinity of opening a to b is the fraction of a's players who also play b. A candidate's score is the sum
    of its affinities from all of the player's openings. Both steps weight an opening by the square root of
    its share of the player's games, so favourites count more and a highly active account counts as one player.
    Ties go to the opening with more players. Games are deduplicated first.
    """
    deduplicated_df = deduplicate_games(
        games.where(F.col("eco_code").isNotNull()), "eco_code"
    )
    play_counts_df = stage(deduplicated_df.groupBy("username", "eco_code").count())
    code_index_df = stage(_index_by_popularity(play_counts_df))
    repertoires_df = checkpoint(
        _build_repertoires(
            salted_lookup_join(
                play_counts_df, code_index_df, ["eco_code"], ["username"]
            )
        )
    )

    n_codes = code_index_df.count()
    tile_width = max(1, TILE_CELLS // max(n_codes, 1))
    candidates_df = empty_table(games.sparkSession, _CANDIDATES_SCHEMA)
    for start in range(0, n_codes, tile_width):
        tile = _AffinityTile(
            range(start, min(start + tile_width, n_codes)),
            n_codes,
            players_at_once=tile_width,
        )
        candidates_df = candidates_df.union(tile.best_candidates(repertoires_df, n))

    rank = F.row_number().over(
        Window.partitionBy("username").orderBy(F.desc("score"), "code")
    )
    top_n_df = candidates_df.withColumn("place", rank).where(F.col("place") <= n)
    return salted_lookup_join(top_n_df, code_index_df, ["code"], ["username"]).select(
        "username", "place", "eco_code"
    )


def _index_by_popularity(play_counts_df: DataFrame) -> DataFrame:
    """Assign each `eco_code` a zero-based index, `code`, in descending order of player count."""
    popularity_df = play_counts_df.groupBy("eco_code").agg(
        (-F.count("*")).alias("minus_players")
    )
    return Series.of(popularity_df, [], ["minus_players", "eco_code"]).rows.selectExpr(
        "eco_code", "position AS code"
    )


def _build_repertoires(play_counts_df: DataFrame) -> DataFrame:
    """Return one row per player with `codes` and `weights` arrays, holding one entry per distinct opening."""
    entries = F.collect_list(F.struct("code", "count")).alias("entries")
    weights = F.transform(
        "entries.count",
        lambda count: F.ceil(_WEIGHT_SCALE * F.sqrt(count / F.col("n_games"))),
    )
    return (
        play_counts_df.groupBy("username")
        .agg(entries, F.sum("count").alias("n_games"))
        .select(
            "username", F.col("entries.code").alias("codes"), weights.alias("weights")
        )
    )


@dataclass(frozen=True)
class _AffinityTile:
    """A column block of the affinity matrix, from all `n_rows` openings to the candidates in `codes`."""

    codes: range
    n_rows: int
    players_at_once: int

    def best_candidates(self, repertoires_df: DataFrame, n: int) -> DataFrame:
        """Return each player's top `n` unplayed codes in this tile."""
        affinity = repertoires_df.sparkSession.sparkContext.broadcast(
            self._affinities(repertoires_df)
        )
        scored_df = repertoires_df.mapInPandas(
            lambda batches: (
                self._score(batch, affinity.value, n) for batch in self._slices(batches)
            ),
            _CANDIDATES_SCHEMA,
        )
        staged_df = stage(scored_df.where(F.col("score") >= 0))
        affinity.destroy()
        return staged_df

    def _slices(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), self.players_at_once):
                yield batch.iloc[start : start + self.players_at_once]

    def _affinities(self, repertoires_df: DataFrame) -> np.ndarray:
        partial_sums_df = repertoires_df.mapInPandas(
            self._overlaps, "cell int, weight double"
        )
        flat_indices, weights = map(
            np.asarray, partial_sums_df.groupBy("cell").sum("weight").toArrow().columns
        )
        cooccurrence = np.zeros((self.n_rows, len(self.codes) + 1))
        cooccurrence.flat[flat_indices] = weights
        # Smooth by adding one player to each denominator, which damps the affinities of rarely played openings.
        return np.rint(
            _AFFINITY_SCALE
            * cooccurrence[:, :-1]
            / (cooccurrence[:, -1:] + _WEIGHT_SCALE)
        )

    def _overlaps(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Yield a partition's sparse weighted co-occurrence matrix. The last column is each opening's total weight."""
        totals = np.zeros((self.n_rows, len(self.codes) + 1))
        for weights, played_mask in map(self._matrices, self._slices(batches)):
            totals += np.column_stack([weights.T @ played_mask, weights.sum(axis=0)])
        flat_indices = np.flatnonzero(totals)
        yield pd.DataFrame({"cell": flat_indices, "weight": totals.flat[flat_indices]})

    def _score(self, batch: pd.DataFrame, affinity: np.ndarray, n: int) -> pd.DataFrame:
        weights, played_mask = self._matrices(batch)
        scores = np.where(played_mask, -1.0, weights @ affinity)
        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :n]
        return pd.DataFrame(
            {
                "username": np.repeat(
                    batch["username"].to_numpy(), top_indices.shape[1]
                ),
                "code": top_indices.ravel() + self.codes.start,
                "score": np.take_along_axis(scores, top_indices, axis=1).ravel(),
            }
        )

    def _matrices(self, batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Return the player-by-opening weight matrix and a mask of the tile's codes that each player has played."""
        player_indices = np.repeat(np.arange(len(batch)), batch["codes"].map(len))
        codes = np.concatenate(batch["codes"].array)
        weights = np.zeros((len(batch), self.n_rows))
        played_mask = np.zeros((len(batch), len(self.codes)))
        weights[player_indices, codes] = np.concatenate(batch["weights"].array)
        in_tile = (codes >= self.codes.start) & (codes < self.codes.stop)
        played_mask[player_indices[in_tile], codes[in_tile] - self.codes.start] = 1
        return weights, played_mask
