"""Approximate nearest neighbour search with an LSH forest (Bawa, Condie and Ganesan, "LSH forest", 2005).

Each tree hashes a vector to 64 bits, one per random hyperplane, and stores the hashes sorted. Similar vectors
tend to share long prefixes. A query starts at its longest matching prefix, then shortens it one bit at a time
across all trees until there are enough candidates to rank by exact distance.

Vectors are hash-partitioned into shards, so dense regions do not cause task skew. Each shard has its own
forest, and queries are replicated to every shard in blocks.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookery.llm.arrays import concat_ranges
from rookery.llm.columns import bind_group_function
from rookery.scratch import stage

SHARD_BYTES = 32 * 2**20
QUERY_BLOCK_BYTES = 8 * 2**20

# Number of vectors sampled from each shard to measure its recall against brute-force search.
CALIBRATION_QUERIES = 64

_HASH_BITS = 64
_SUFFIX_MASKS = np.array(
    [2 ** (_HASH_BITS - depth) - 1 for depth in range(_HASH_BITS + 1)], np.uint64
)
_ARRAY_DTYPES = {
    "ids": np.int64,
    "vectors": np.float64,
    "thresholds": np.float64,
    "hashes": np.uint64,
    "members": np.int32,
}
_SHARD_SCHEMA = "dimension int, shard long, n_hits long, recall double, " + ", ".join(
    f"{name} binary" for name in _ARRAY_DTYPES
)
_NEIGHBOURS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("distance", pa.float64())]
)


def build_forest(
    vectors: DataFrame, k: int = 10, n_trees: int = 64, recall: float = 0.97
) -> DataFrame:
    """Index the valid rows of `vectors` (vec_id, embedding) and return one row per shard.

    Each shard increases `n_hits`, the number of tree entries a search retrieves, until recall@k on
    `CALIBRATION_QUERIES` of its own vectors reaches `recall`. The `recall` column holds the measured value.

    Rows with a null id are skipped, as are vectors that are null, empty, all zero or contain a null or
    non-finite value. Only vectors of the same dimension are compared.
    """
    rows = _assign_partitions(
        _filter_valid_vectors(vectors), "shard", SHARD_BYTES, extra_bytes=12 * n_trees
    )
    return stage(
        rows.groupBy("dimension", "shard").applyInArrow(
            bind_group_function(_build_shard, k, n_trees, recall), _SHARD_SCHEMA
        )
    )


def nearest_neighbours(forest: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Find the `k` approximate nearest neighbours of each row of `queries` (vec_id, embedding).

    Returns (query_id, rank, vec_id, distance), with exact Euclidean distances and ties broken by smallest id.
    A query never matches its own id, and matches all other vectors if there are fewer than `k`. Duplicate ids
    are deduplicated by minimum distance. Invalid queries (see `build_forest`) produce no rows.
    """
    blocks = stage(
        _assign_partitions(_filter_valid_vectors(queries), "block", QUERY_BLOCK_BYTES)
    )
    replicated_queries = _replicate_to_partitions(blocks, forest, "shard")
    replicated_shards = _replicate_to_partitions(forest, blocks, "block")
    group_keys = "dimension", "shard", "block"
    cogrouped = replicated_queries.groupBy(*group_keys).cogroup(
        replicated_shards.groupBy(*group_keys)
    )
    candidates = cogrouped.applyInArrow(
        partial(_search_shard, k), "query_id long, vec_id long, distance double"
    )
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.min("distance").alias("distance")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    return deduplicated.select(
        "query_id", rank.alias("rank"), "vec_id", "distance"
    ).filter(F.col("rank") <= k)


class _ForestShard:
    """Index for one shard. Row t of `hashes` holds tree t's sorted hashes, and `members` maps them to vector rows."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        hashes: np.ndarray,
        members: np.ndarray,
    ):
        self.ids = ids
        self.vectors = vectors.reshape(len(ids), -1)
        self.hashes = hashes.reshape(-1, len(ids))
        self.members = members.ravel()

    def candidates(self, query_hashes: np.ndarray, n_hits: int) -> Iterator[np.ndarray]:
        """Yield each query's candidate rows, using the longest prefixes that match `n_hits` entries across all trees."""
        depth = self._longest_prefix(query_hashes)
        lower, upper = np.zeros((2, *query_hashes.shape), np.int64)
        pending = np.arange(len(depth))
        while len(pending):
            suffix_masks = _SUFFIX_MASKS[depth[pending]]
            for tree, tree_hashes in enumerate(self.hashes):
                pending_hashes = query_hashes[tree, pending]
                lower[tree, pending] = np.searchsorted(
                    tree_hashes, pending_hashes & ~suffix_masks, "left"
                )
                upper[tree, pending] = np.searchsorted(
                    tree_hashes, pending_hashes | suffix_masks, "right"
                )
            needs_more_hits = (upper[:, pending] - lower[:, pending]).sum(
                axis=0
            ) < n_hits
            pending = pending[needs_more_hits & (depth[pending] > 0)]
            depth[pending] -= 1
        tree_starts = np.arange(len(self.hashes)) * len(self.ids)
        for starts, ends in zip(lower.T, upper.T, strict=True):
            is_candidate = np.zeros(len(self.ids), bool)
            is_candidate[
                self.members[concat_ranges(tree_starts + starts, ends - starts)]
            ] = True
            yield np.flatnonzero(is_candidate)

    def nearest(
        self, query_id: int, query: np.ndarray, rows: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and distances of the `k` nearest neighbours among `rows`, which must be sorted by id."""
        rows = rows[self.ids[rows] != query_id]
        diffs = self.vectors[rows] - query
        ids, starts = np.unique(self.ids[rows], return_index=True)
        distances = np.minimum.reduceat(
            np.sqrt(np.einsum("ij,ij->i", diffs, diffs)), starts
        )
        top_k = np.argsort(distances, kind="stable")[:k]
        return ids[top_k], distances[top_k]

    def _longest_prefix(self, query_hashes: np.ndarray) -> np.ndarray:
        """Return each query's longest prefix match length in any tree. The best match is adjacent in sort order."""
        min_xor = np.full(query_hashes.shape[1], _SUFFIX_MASKS[0])
        for tree_hashes, search_hashes in zip(self.hashes, query_hashes, strict=True):
            position = np.searchsorted(tree_hashes, search_hashes)
            for neighbour in (position - 1, position):
                np.minimum(
                    min_xor,
                    tree_hashes.take(neighbour, mode="clip") ^ search_hashes,
                    out=min_xor,
                )
        return _HASH_BITS - np.searchsorted(_SUFFIX_MASKS[::-1], min_xor)


def _build_shard(
    k: int, n_trees: int, wanted_recall: float, rows: pa.Table
) -> pa.Table:
    ids, vectors = _to_ids_and_matrix(rows.sort_by("vec_id"))
    rng = np.random.default_rng(0)
    # Each hyperplane passes through the mean of a few sampled vectors, so it also splits uncentred data.
    thresholds = np.empty((n_trees, _HASH_BITS))
    for tree in range(n_trees):
        centroids = vectors[rng.integers(len(ids), size=(8, _HASH_BITS))].mean(axis=0)
        thresholds[tree] = np.einsum(
            "bd,db->b", centroids, _random_hyperplanes(tree, vectors.shape[1])
        )
    unsorted_hashes = _hash_vectors(vectors, thresholds)
    members = np.argsort(unsorted_hashes, axis=1).astype(np.int32)
    hashes = np.take_along_axis(unsorted_hashes, members, axis=1)

    query_rows = rng.permutation(len(ids))[:CALIBRATION_QUERIES]
    n_hits, recall = _calibrate(
        _ForestShard(ids, vectors, hashes, members),
        query_rows,
        unsorted_hashes[:, query_rows],
        k,
        wanted_recall,
    )
    arrays = zip(
        _ARRAY_DTYPES, (ids, vectors, thresholds, hashes, members), strict=True
    )
    shard = {
        "dimension": rows["dimension"][:1],
        "shard": rows["shard"][:1],
        "n_hits": [n_hits],
        "recall": [recall],
    }
    return pa.table(shard | {name: [values.tobytes()] for name, values in arrays})


def _calibrate(
    forest: _ForestShard,
    query_rows: np.ndarray,
    hashes: np.ndarray,
    k: int,
    wanted_recall: float,
) -> tuple[int, float]:
    """Return the number of hits at which the sample queries reach `wanted_recall`, and the measured recall."""
    all_rows = np.arange(len(forest.ids))
    ground_truth = [
        forest.nearest(forest.ids[row], forest.vectors[row], all_rows, k)[0]
        for row in query_rows
    ]
    n_hits = len(forest.hashes) * (k + 1)
    while True:
        pairs = zip(ground_truth, forest.candidates(hashes, n_hits), strict=True)
        is_retrieved = np.concatenate(
            [np.isin(true_ids, forest.ids[rows]) for true_ids, rows in pairs]
        )
        if is_retrieved.all() or is_retrieved.mean() >= wanted_recall:
            return n_hits, float(is_retrieved.mean()) if len(is_retrieved) else 1.0
        n_hits = n_hits * 3 // 2


def _search_shard(k: int, queries: pa.Table, shard: pa.Table) -> pa.Table:
    if not len(queries) or not len(shard):
        return _NEIGHBOURS_SCHEMA.empty_table()
    arrays = {
        name: np.frombuffer(shard[name][0].as_py(), dtype)
        for name, dtype in _ARRAY_DTYPES.items()
    }
    thresholds = arrays.pop("thresholds").reshape(-1, _HASH_BITS)
    forest = _ForestShard(**arrays)
    query_ids, vectors = _to_ids_and_matrix(queries)
    # A row matches at most once per tree, so this many hits cover k rows besides the query itself.
    n_hits = max(shard["n_hits"][0].as_py(), len(thresholds) * (k + 1))
    candidates = forest.candidates(_hash_vectors(vectors, thresholds), n_hits)
    neighbours = [
        forest.nearest(*query, k)
        for query in zip(query_ids, vectors, candidates, strict=True)
    ]
    ids, distances = zip(*neighbours, strict=True)
    repeated_query_ids = np.repeat(query_ids, list(map(len, ids)))
    return pa.table(
        [repeated_query_ids, np.concatenate(ids), np.concatenate(distances)],
        schema=_NEIGHBOURS_SCHEMA,
    )


def _hash_vectors(vectors: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the 64-bit hashes of `vectors`, with one row per tree."""
    tree_bits = (
        vectors @ _random_hyperplanes(tree, vectors.shape[1]) > tree_thresholds
        for tree, tree_thresholds in enumerate(thresholds)
    )
    return np.array(
        [np.packbits(bits, axis=1).view(">u8")[:, 0] for bits in tree_bits], np.uint64
    )


def _random_hyperplanes(tree: int, dimension: int) -> np.ndarray:
    return np.random.default_rng([tree, dimension]).standard_normal(
        (dimension, _HASH_BITS)
    )


def _to_ids_and_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return rows["vec_id"].to_numpy(), rows[
        "vector"
    ].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    valid_rows = rows.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return valid_rows.withColumn("dimension", F.size("vector"))


def _assign_partitions(
    rows: DataFrame, name: str, partition_bytes: int, extra_bytes: int = 0
) -> DataFrame:
    """Deduplicate `rows` and add a partition id column `name`, targeting `partition_bytes` per partition in each dimension."""
    n_parts = F.ceil(
        F.count("*") * (8 * F.col("dimension") + extra_bytes) / partition_bytes
    )
    with_counts = _with_dimension_aggregate(
        rows.distinct(), rows, n_parts.alias("n_parts")
    )
    return with_counts.withColumn(
        name, F.pmod(F.xxhash64("vec_id", "vector"), F.col("n_parts"))
    ).drop("n_parts")


def _replicate_to_partitions(rows: DataFrame, parts: DataFrame, name: str) -> DataFrame:
    """Replicate each row to every partition of its dimension, with the partition id in column `name`."""
    return _with_dimension_aggregate(rows, parts, F.max(name).alias(name)).withColumn(
        name, F.explode(F.sequence(F.lit(0), name))
    )


def _with_dimension_aggregate(
    rows: DataFrame, source: DataFrame, agg_expr: Column
) -> DataFrame:
    """Broadcast-join a per-dimension aggregate of `source`. Its row count is bounded by the longest vector's length."""
    return rows.join(
        F.broadcast(source.groupBy("dimension").agg(agg_expr)), "dimension"
    )
