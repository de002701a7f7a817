"""Score document quality with a conditional random field (CRF) that labels each line good or bad.

Each line's features come from the line itself and from the previous and next lines. Labels exist only at the
document level, so each training line inherits its document's label. Scores depend only on the text.
"""

import string
from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.llm import line_crf
from rookery.llm.arrays import (
    from_binary,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    to_binary,
)
from rookery.llm.columns import make_text_udf, with_struct_fields
from rookery.llm.words import split_words
from rookery.scratch import Workspace

# The fraction of a line in each byte class is a feature. Lowercase letters and non-ASCII bytes make up the rest.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t\r",
    ".,;:'\"()-",
    "!?",
    "|/\\<>[]{}=_",
    "#$%&*+@^`~",
)
_SHORT_WORD_BYTES = 3
_N_LINE_FEATURES = len(_BYTE_CLASSES) + 6

# Prior log odds that a line is good, regardless of its features. Without labels, every text is classified as good.
_PRIOR_LOG_ODDS = 2.0
_PENALTY = 0.03

# Inherited labels are constant within a document, so this fraction of training lines is randomly swapped,
# along with their labels. This teaches the CRF to detect a bad line between good ones.
_SWAP_FRACTION = 0.15


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_lines: int = 200_000,
) -> np.ndarray:
    """Fit the model on `labels` (doc_id, quality), where 1 is good and 0 is bad, and return its weights.

    Training uses a sample: the first `max_documents` labelled documents ordered by id hash, keeping whole
    documents that fit within a total of `max_lines` lines. Labels other than 0 and 1 are ignored, as are ids
    with conflicting labels. Without any valid labels, the model classifies every text as good.
    """
    doc_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    valid_labels = doc_labels.filter(F.col("label").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    features_col = make_text_udf(_extract_features, "shapes binary, n_lines long")(
        "text"
    )
    sample = with_struct_fields(
        docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id"),
        features_col,
    )

    line_features = [np.zeros((0, _N_LINE_FEATURES), np.float32)]
    line_labels = []
    lengths = []
    with Workspace(docs.sparkSession) as workspace:
        ordered = workspace.stage(sample.drop("text").distinct()).orderBy(
            F.xxhash64("doc_id"), "shapes"
        )
        for row in ordered.filter(F.col("n_lines") <= max_lines).toLocalIterator():
            if len(line_labels) + row.n_lines <= max_lines:
                line_features.append(
                    np.frombuffer(row.shapes, np.float32).reshape(-1, _N_LINE_FEATURES)
                )
                line_labels += [row.label] * row.n_lines
                lengths.append(row.n_lines)

    offsets = lengths_to_offsets(np.array(lengths, np.int64))
    rng = np.random.default_rng(0)
    order = np.arange(offsets[-1])
    swap_indices = np.flatnonzero(rng.random(len(order)) < _SWAP_FRACTION)
    order[swap_indices] = rng.permutation(swap_indices)
    features = _add_context_features(np.concatenate(line_features)[order], offsets)
    prior = np.concatenate([[_PRIOR_LOG_ODDS], np.zeros(features.shape[1] + 1)])
    return line_crf.fit(
        features, np.array(line_labels)[order], offsets, prior, _PENALTY
    )


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add `line_scores`, each line's probability of being good, and `score`, their length-weighted mean.

    A line's weight is its byte length plus one for the newline. Null or empty text is scored as a single
    empty line. No shuffle is required.
    """
    return with_struct_fields(
        docs,
        make_text_udf(
            partial(_score, weights), "score double, line_scores array<float>"
        )("text"),
    )


def _score(weights: np.ndarray, texts: pa.Array) -> Iterable:
    lines, offsets = _split_lines(texts)
    line_scores = line_crf.good_marginals(
        weights, _add_context_features(_line_features(lines), offsets), offsets
    )
    lengths = pc.binary_length(lines).to_numpy() + 1
    scores = segment_sums(line_scores * lengths, offsets) / segment_sums(
        lengths, offsets
    )
    return np.clip(scores, 0, 1), pa.ListArray.from_arrays(
        offsets, line_scores.astype(np.float32)
    )


def _extract_features(texts: pa.Array) -> Iterable:
    lines, offsets = _split_lines(texts)
    return to_binary(
        _line_features(lines).ravel(), offsets * _N_LINE_FEATURES
    ), np.diff(offsets)


def _split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    split = pc.split_pattern(texts.fill_null(""), "\n")
    return split.flatten(), lengths_to_offsets(pc.list_value_length(split).to_numpy())


def _line_features(lines: pa.Array) -> np.ndarray:
    """Return one row of `_N_LINE_FEATURES` features per line, each scaled to roughly [0, 1]."""
    data, offsets = from_binary(lines)
    n_bytes = np.diff(offsets)
    n_classes = len(_BYTE_CLASSES) + 1
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(_BYTE_CLASSES, start=1):
        byte_to_class[list(chars.encode())] = class_id
    bin_ids = (
        np.repeat(np.arange(len(lines)) * n_classes, n_bytes) + byte_to_class[data]
    )
    class_counts = np.bincount(bin_ids, minlength=len(lines) * n_classes).reshape(
        -1, n_classes
    )

    words = split_words(lines)
    line_ids = offsets_to_segment_ids(words.offsets)
    n_words = np.maximum(np.diff(words.offsets), 1)
    # Put the line id in the high 32 bits of each key so that sorting keeps words grouped by line.
    line_bits = line_ids.astype(np.uint64) << 32
    word_keys = line_bits | words.hashes >> 32
    trigram_keys = word_keys.copy()
    for lag in (1, 2):
        same_line = line_ids[lag:] == line_ids[:-lag]
        trigram_keys[lag:] ^= same_line * (mix64(words.hashes[:-lag] + lag) >> 32)

    def adjacent_duplicate_ratio(keys: np.ndarray) -> np.ndarray:
        return (
            np.bincount(line_ids[1:][keys[1:] == keys[:-1]], minlength=len(lines))
            / n_words
        )

    features = [
        *np.sqrt(class_counts[:, 1:].T / np.maximum(n_bytes, 1)),
        np.log1p(np.minimum(n_bytes, 2_000)) / 8,
        n_bytes == 0,
        np.minimum(segment_sums(words.n_bytes, words.offsets) / n_words, 30) / 10,
        segment_sums(words.n_bytes <= _SHORT_WORD_BYTES, words.offsets) / n_words,
        adjacent_duplicate_ratio(word_keys),
        adjacent_duplicate_ratio(np.sort(trigram_keys)),
    ]
    return np.column_stack(features).astype(np.float32)


def _add_context_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Add an intercept, a single-line document flag, and feature deltas for the previous and next lines."""
    indices = np.arange(len(features))
    prev_idx, next_idx = indices - 1, indices + 1
    prev_idx[offsets[:-1]] += 1
    next_idx[offsets[1:] - 1] -= 1
    is_single_line = prev_idx == next_idx
    return np.column_stack(
        [
            np.ones(len(features)),
            is_single_line,
            features,
            features[prev_idx] - features,
            features[next_idx] - features,
        ]
    )
