"""Player pools: connected components of the opponent graph. Ratings are only comparable within a pool."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.operators.keys import salted_lookup_join
from rookery.operators.opponents import opponent_name
from rookery.scratch import stage


def player_pools(games: DataFrame) -> DataFrame:
    """Return every lowercased player name, tracked or not, with its pool ID (the minimum name) and pool size."""
    player = F.lower("username")
    edges_df = games.select(
        player.alias("a"), F.coalesce(opponent_name(), player).alias("b")
    )
    components_df = stage(connected_components(edges_df))
    pools_df = components_df.groupBy("leader").agg(
        F.min("node").alias("pool"), F.count("*").alias("pool_size")
    )
    joined_df = salted_lookup_join(components_df, pools_df, ["leader"], ["node"])
    return joined_df.select(F.col("node").alias("player_name"), "pool", "pool_size")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with a `leader` that uniquely identifies its component.

    The graph is contracted level by level: each node maps to the best-ranked node among itself and its
    neighbours, and edges within the resulting groups are dropped. Ranks are re-randomized by hashing, so each
    level removes a constant fraction of the nodes and even a long chain needs few levels (Boegeholz, Brand
    and Todor, "In-database connected component analysis", 2020).
    """
    remaining_edges_df = stage(_to_undirected_edges(edges_df))
    levels = []
    while not levels or not remaining_edges_df.isEmpty():
        # Reuse each ranking for two levels so all of a hub's neighbours can merge into its new representative.
        representatives_df = stage(
            _choose_representatives(remaining_edges_df, seed=len(levels) // 2)
        )
        levels.append(representatives_df)
        remaining_edges_df = stage(
            _contract_edges(remaining_edges_df, representatives_df)
        )

    components_df = levels.pop()
    for representatives_df in reversed(levels):
        components_df = _map_to_representatives(
            representatives_df, "leader", components_df
        )
    return components_df


def _to_undirected_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _choose_representatives(edges_df: DataFrame, seed: int) -> DataFrame:
    rank_a, rank_b = (
        F.struct(F.xxhash64(F.lit(seed), endpoint), F.col(endpoint).alias("node"))
        for endpoint in ("a", "b")
    )
    candidates_df = edges_df.select(
        F.least(rank_a, rank_b).alias("offer"),
        F.explode(F.array("a", "b")).alias("node"),
    )
    return candidates_df.groupBy("node").agg(F.min("offer")["node"].alias("leader"))


def _contract_edges(edges_df: DataFrame, representatives_df: DataFrame) -> DataFrame:
    relabelled_df = _map_to_representatives(
        _map_to_representatives(edges_df, "a", representatives_df),
        "b",
        representatives_df,
    )
    return _to_undirected_edges(relabelled_df.filter(F.col("a") != F.col("b")))


def _map_to_representatives(
    df: DataFrame, column: str, representatives_df: DataFrame
) -> DataFrame:
    """Replace the nodes in `column` with their representatives, leaving unmatched nodes unchanged."""
    lookup_df = representatives_df.select(
        F.col("node").alias(column), F.col("leader").alias("moved_to")
    )
    joined_df = salted_lookup_join(df, lookup_df, [column], df.columns)
    return joined_df.withColumn(column, F.coalesce("moved_to", column)).drop("moved_to")
