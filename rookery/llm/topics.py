"""Unsupervised topic clustering using spherical k-means over hashed term frequencies.

Vectors are centred per language first; otherwise the clusters would just reproduce the languages. All sums
use integers, so the topics do not depend on how the documents are partitioned.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.llm.arrays import from_binary, offsets_to_segment_ids, to_binary
from rookery.llm.columns import make_text_udf, with_struct_fields
from rookery.llm.words import split_words
from rookery.scratch import Workspace

_WORD_BUCKETS = 256
_LANGUAGE_BUCKETS = 251

# Fixed-point scale for term frequencies and unit vectors.
_SCALE = 2**14


def with_topics(docs: DataFrame, n_topics: int = 8, n_passes: int = 4) -> DataFrame:
    """Add a zero-based `topic` ID and an `n_words` column to `docs` (text, lang).

    Each pass scans all documents. A null language is treated as a separate language, and texts with no words
    are still assigned a topic. The documents are not shuffled.
    """
    language_bucket = F.pmod(F.xxhash64("lang"), F.lit(_LANGUAGE_BUCKETS))
    term_frequencies = make_text_udf(_packed_term_frequencies, "profile binary")(
        "text"
    )["profile"]
    with Workspace(docs.sparkSession) as workspace:
        features_df = workspace.stage(
            docs.select(
                language_bucket.alias("language"), term_frequencies.alias("profile")
            )
        )
        means = _group_means(
            features_df, _LANGUAGE_BUCKETS, lambda languages, rows: (languages, rows)
        )
        centres = np.random.default_rng(0).standard_normal((n_topics, _WORD_BUCKETS))
        for _ in range(n_passes):
            centres = _group_means(
                features_df, n_topics, partial(_assign_clusters, means, centres)
            )
    topic_udf = make_text_udf(
        partial(_predict_topics, means, centres), "topic int, n_words long"
    )
    return with_struct_fields(docs, topic_udf("text", language_bucket))


def _group_means(
    features_df: DataFrame, n_groups: int, assign_fn: Callable
) -> np.ndarray:
    """Return each group's mean vector (zeros if empty). `assign_fn` maps each row to its group and vector."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((n_groups, _WORD_BUCKETS + 1), np.int64)
        for batch in batches:
            rows = from_binary(batch["profile"], np.uint16)[0].reshape(
                -1, _WORD_BUCKETS
            )
            groups, vectors = assign_fn(batch["language"].to_numpy(), rows)
            for group in np.unique(groups):
                members = vectors[groups == group]
                totals[group] += np.append(
                    members.sum(axis=0, dtype=np.int64), len(members)
                )
        flat_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": flat_indices, "total": totals.ravel()[flat_indices]}
        )

    cell_sums = (
        features_df.mapInArrow(sum_partition, "cell long, total long")
        .groupBy("cell")
        .sum("total")
        .toArrow()
    )
    sums = np.zeros((n_groups, _WORD_BUCKETS + 1))
    sums.flat[cell_sums[0].to_numpy()] = cell_sums[1].to_numpy()
    return sums[:, :-1] / np.maximum(sums[:, -1:], 1)


def _assign_clusters(
    means: np.ndarray, centres: np.ndarray, languages: np.ndarray, rows: np.ndarray
) -> tuple:
    """Centre and scale each row by its language mean, then return its nearest centroid and normalized vector."""
    normalized = _normalize_vectors(
        (rows - means[languages]) / np.sqrt(means + 1)[languages]
    )
    return (normalized @ _normalize_vectors(centres).T).argmax(axis=1), normalized


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors
        * (_SCALE / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12))
    ).round()


def _hashed_term_frequencies(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's relative term frequency per hash bucket, and its word count."""
    words = split_words(texts)
    n_words = np.diff(words.offsets)
    flat_indices = offsets_to_segment_ids(words.offsets) * _WORD_BUCKETS + (
        words.hashes & (_WORD_BUCKETS - 1)
    ).view(np.int64)
    counts = np.bincount(flat_indices, minlength=len(texts) * _WORD_BUCKETS).reshape(
        -1, _WORD_BUCKETS
    )
    return (counts * _SCALE // np.maximum(n_words, 1)[:, None]).astype(
        np.uint16
    ), n_words


def _packed_term_frequencies(texts: pa.Array) -> Iterable:
    return [
        to_binary(
            _hashed_term_frequencies(texts)[0].ravel(),
            np.arange(len(texts) + 1) * _WORD_BUCKETS,
        )
    ]


def _predict_topics(
    means: np.ndarray, centres: np.ndarray, texts: pa.Array, languages: pa.Array
) -> Iterable:
    rows, n_words = _hashed_term_frequencies(texts)
    return _assign_clusters(means, centres, languages.to_numpy(), rows)[0], n_words
