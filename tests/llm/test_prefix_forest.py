import numpy as np
import pyarrow as pa
import pytest

from rookery.llm import prefix_forest, queries
from rookery.llm.prefix_forest import build_forest, nearest_neighbours
from tests.llm.corpora import to_arrow_table, assert_rows, read_rows
from tests.support import collect_tuples

VECTORS_SCHEMA = pa.schema(
    [("vec_id", pa.int64()), ("embedding", pa.list_(pa.float64()))]
)


def vectors(spark, rows):
    return spark.createDataFrame(to_arrow_table(rows, VECTORS_SCHEMA))


def recall_at_10(neighbours, embeddings) -> float:
    """Return the fraction of (query, rank, neighbour, distance) rows that are in the exact top 10."""
    hits = []
    for query_id, _, neighbour_id, distance in neighbours:
        distances = np.linalg.norm(embeddings - embeddings[query_id], axis=1)
        assert neighbour_id != query_id and distance == pytest.approx(
            distances[neighbour_id], rel=1e-12
        )
        hits.append(distances[neighbour_id] <= np.partition(distances, 10)[10])
    return np.mean(hits)


def test_recall_on_sample_vectors(spark, data_root):
    rows = sorted(read_rows(data_root / "sf0.1", "embeddings", "vec_id", "embedding"))
    neighbours = collect_tuples(
        queries.vector_neighbours(spark, str(data_root / "sf0.1"))
    )
    assert [row[:2] for row in neighbours] == [
        (query_id, rank)
        for query_id in range(0, len(rows), 100)
        for rank in range(1, 11)
    ]
    assert recall_at_10(neighbours, np.array([vector for _, vector in rows])) >= 0.9


def test_clusters_far_from_origin_need_few_candidates_per_shard(spark, monkeypatch):
    monkeypatch.setattr(prefix_forest, "SHARD_BYTES", 2**21)
    monkeypatch.setattr(prefix_forest, "QUERY_BLOCK_BYTES", 2**12)
    rng = np.random.default_rng(0)
    embeddings = (
        500
        + 20 * rng.normal(size=(100, 16))[rng.integers(100, size=6_000)]
        + rng.normal(size=(6_000, 16))
    )
    vectors_df = vectors(spark, enumerate(embeddings.tolist()))
    forest_df = build_forest(vectors_df)
    neighbours = collect_tuples(
        nearest_neighbours(forest_df, vectors_df.filter("vec_id % 100 = 0"))
    )
    assert len(neighbours) == 600 and recall_at_10(neighbours, embeddings) >= 0.95
    assert forest_df.count() > 1 and all(
        n_hits < 0.05 * 64 * 2_000 for (n_hits,) in collect_tuples(forest_df, "n_hits")
    )


def test_breaks_ties_between_identical_vectors_by_lowest_id(spark, monkeypatch):
    monkeypatch.setattr(prefix_forest, "SHARD_BYTES", 2**16)
    vectors_df = vectors(spark, [(i, [1.0, 2.0]) for i in range(300)])
    neighbours_df = nearest_neighbours(
        build_forest(vectors_df), vectors_df.filter("vec_id = 1"), k=3
    )
    assert_rows(
        neighbours_df, "rank vec_id distance", [(1, 0, 0.0), (2, 2, 0.0), (3, 3, 0.0)]
    )


def test_ignores_invalid_rows_and_deduplicates_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [4.0, 4.0]),
        (2, [4.0, 4.0]),
        (2, [1.0, 9.0]),
        (3, [1.0]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = vectors(
        spark, rows + list(enumerate(invalid_vectors, start=10))
    ).selectExpr("*", "1 AS shard", "2 AS vector")
    neighbours_df = nearest_neighbours(build_forest(vectors_df), vectors_df)
    assert_rows(
        neighbours_df, "query_id rank vec_id distance", [(1, 1, 2, 5.0), (2, 1, 1, 5.0)]
    )


def test_empty_index_returns_no_rows(spark):
    assert nearest_neighbours(
        build_forest(vectors(spark, [])), vectors(spark, [(1, [1.0])])
    ).isEmpty()
