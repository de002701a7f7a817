"""Score texts with a probabilistic suffix tree of any size.

The most frequent states and entries (the head) are broadcast, so most tokens are scored map-side. For the other
keys (the tail), each block of texts sends lookup requests to the owning shards. The texts are never shuffled.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from rookery.llm.arrays import from_binary, lengths_to_offsets, segment_sums, to_binary
from rookery.llm.columns import bind_group_function, iter_text_slices
from rookery.llm.parcels import (
    PACKET_SCHEMA,
    make_records,
    pack_records,
    unpack_records,
)
from rookery.llm.suffix_tree import HASH_JOIN_CONF, SuffixTree
from rookery.llm.token_walk import BLOCK_BYTES, KEYS_PER_TASK, TokenWalk
from rookery.scratch import Workspace, stage
from rookery.session import settings_applied

# Broadcast size limits: the number of highest-count entries, and the 64-bit words in the tail's Bloom filter.
HEAD_ENTRIES = 1_500_000
_FILTER_WORDS = 2**21

# A larger tail means more lookups per text, so texts are scored in parts and only one part's requests and
# responses are on disk at a time. Each token has only a few keys, so a few parts are enough.
_TAIL_ENTRIES_PER_PART = 4_000_000
_MAX_PARTS = 8

# The first row of a block holds its distinct `rare_keys` in ascending order. Texts reference them by index.
_PARTIAL_SCORES_SCHEMA = (
    "block long, doc_id long, n_tokens long, n_known long, word_gain double, context_gain double, "
    "rare_words binary, rare_followers binary, rare_keys binary"
)
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
_ENTRY_DTYPE = np.dtype([("key", np.uint64), ("gain", np.float64)])


class _HeadIndex:
    """Index of entries sorted by key. Keys are hashes, so their high bits locate the start of a short linear scan."""

    def __init__(self, entries: pa.Table):
        keys = entries["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        n_bits = len(keys).bit_length() + 1
        # Sentinels: the last key terminates every scan, and the last gain is used for index -1 (not found).
        self._keys = np.append(keys[order], ~np.uint64(0))
        self.gains = np.append(entries["gain"].to_numpy()[order], 0.0)
        self._shift = 64 - n_bits
        bucket_sizes = np.bincount(
            (keys >> self._shift).view(np.int64), minlength=2**n_bits
        )
        self._starts = lengths_to_offsets(bucket_sizes).astype(np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key, or -1 if it is not found."""
        indices = self._starts.take((keys >> self._shift).view(np.int64)).astype(
            np.int64
        )
        probed_keys = self._keys.take(indices)
        pending = np.flatnonzero(probed_keys < keys)
        while len(pending):
            indices[pending] += 1
            probed_keys[pending] = self._keys.take(indices[pending])
            pending = pending[probed_keys[pending] < keys[pending]]
        return np.where(
            (probed_keys == keys) & (indices < len(self._keys) - 1), indices, -1
        )


def score_texts(docs: DataFrame, tree: SuffixTree) -> DataFrame:
    """Return (doc_id, n_tokens, n_known, base_score, score) for every row of `docs`, regardless of its ID.

    `score` is the text's log10 probability, and `base_score` is the same using only the root (unigram) model.
    `n_known` counts the tokens seen in training. A null or empty text is treated as a single end token. If the
    tree was trained on an empty corpus, every score is 0.
    """
    spark = docs.sparkSession
    with Workspace(spark) as workspace, settings_applied(spark, HASH_JOIN_CONF):
        head, tail_df = _split_entries(workspace.stage(_entries_with_escapes(tree)))
        n_tail = tail_df.count()
        model = {
            "head": _HeadIndex(head),
            "tail_filter": _build_bloom_filter(tail_df, n_tail),
            "depth": tree.states.select(F.max("depth")).first()[0] or 0,
        }
        score_fn = partial(_score_with_head, spark.sparkContext.broadcast(model))
        finalize_fn = partial(
            _finalize_scores, -math.log10(tree.n_tokens + tree.n_words + 1)
        )

        texts_df = docs.select(F.col("doc_id").cast("long"), "text")
        results = []
        n_parts = min(1 + n_tail // _TAIL_ENTRIES_PER_PART, _MAX_PARTS)
        for part in range(n_parts):
            part_df = texts_df.where(
                F.pmod(F.xxhash64("doc_id", "text"), n_parts) == part
            )
            scored = workspace.stage(
                part_df.mapInArrow(score_fn, _PARTIAL_SCORES_SCHEMA)
            )
            blocks, responses_df = scored.drop("rare_keys").groupBy(
                "block"
            ), _lookup_tail_gains(scored, tail_df, n_tail)
            results.append(
                stage(
                    blocks.cogroup(responses_df.groupBy("destination")).applyInArrow(
                        finalize_fn, _SCORES_SCHEMA
                    )
                )
            )
            workspace.discard(scored)
        return reduce(DataFrame.union, results)


def _lookup_tail_gains(scored: DataFrame, tail_df: DataFrame, n_tail: int) -> DataFrame:
    """Look up each block's rare keys in the tail and return their gains in packets addressed to that block."""
    rare_keys_df = scored.where(F.col("rare_keys").isNotNull()).select(
        "block", "rare_keys"
    )
    n_lookups = (rare_keys_df.select(F.sum(F.length("rare_keys"))).first()[0] or 0) // 8
    n_shards = 1 + (n_lookups + n_tail) // KEYS_PER_TASK
    requests = rare_keys_df.mapInArrow(
        partial(_build_lookup_requests, n_shards), PACKET_SCHEMA
    ).groupBy("destination")
    return requests.cogroup(_group_by_shard(tail_df, n_shards)).applyInArrow(
        _lookup_in_shard, PACKET_SCHEMA
    )


def _entries_with_escapes(tree: SuffixTree) -> DataFrame:
    """Return (key, count, gain), summing each n-gram's score contributions as a follower and as a state.

    A state's n-gram is the next token's context wherever it occurs, so one lookup covers both. The end token
    also serves as its text's start token. A unigram's gain is needed separately for the base score, so its
    escape weight is stored under the bitwise complement of its key.
    """
    escape_key = F.when(F.col("depth") == 1, F.bitwise_not("key")).otherwise(
        F.col("key")
    )
    combined_df = tree.entries.union(
        tree.states.select(escape_key, "count", "log_escape")
    )
    return combined_df.groupBy("key").agg(
        F.max("count").alias("count"), F.sum("gain").alias("gain")
    )


def _split_entries(entries: DataFrame) -> tuple[pa.Table, DataFrame]:
    """Split entries into a collected head (at most `HEAD_ENTRIES` of the most frequent) and a distributed tail.

    The histogram is safe to collect: N tokens produce fewer than sqrt(2N) distinct counts per depth.
    """
    histogram = (
        entries.groupBy("count")
        .agg(F.count("*").alias("n"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    tail_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["n"].to_numpy()) > HEAD_ENTRIES
    ]
    in_head = F.col("count") > int(tail_counts.max(initial=0))
    return entries.where(in_head).select("key", "gain").toArrow(), entries.where(
        ~in_head
    )


def _group_by_shard(entries: DataFrame, n_shards: int) -> GroupedData:
    """Pack entries into packets and group them by key-range shard."""
    return (
        entries.select("key", "gain")
        .mapInArrow(partial(_pack_entries, n_shards), PACKET_SCHEMA)
        .groupBy("destination")
    )


def _pack_entries(
    n_shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack entries into per-shard packets, buffering batches first to avoid many small packets."""
    buffer, n_buffered = [], 0
    for batch in chain(batches, [None]):
        if batch is not None:
            keys = batch["key"].to_numpy().view(np.uint64)
            buffer.append(
                make_records(_ENTRY_DTYPE, key=keys, gain=batch["gain"].to_numpy())
            )
            n_buffered += len(batch)
        if n_buffered and (batch is None or n_buffered >= KEYS_PER_TASK):
            records = np.concatenate(buffer)
            buffer = []
            n_buffered = 0
            yield pack_records(records, (records["key"] >> 32) * n_shards >> 32)


def _build_bloom_filter(entries: DataFrame, n_entries: int) -> np.ndarray:
    """Build a fixed-size Bloom filter with two bits per key, used to skip most lookups of absent keys."""
    shards = _group_by_shard(entries, 1 + n_entries // KEYS_PER_TASK)
    segments = shards.applyInArrow(
        bind_group_function(_build_bloom_segment, _FILTER_WORDS),
        "first long, words binary",
    ).toArrow()
    words = np.zeros(_FILTER_WORDS, np.uint64)
    for row in segments.to_pylist():
        segment = np.frombuffer(row["words"], np.uint64)
        words[row["first"] : row["first"] + len(segment)] |= segment
    return words


def _build_bloom_segment(n_words: int, entries: pa.Table) -> pa.Table:
    """Build the Bloom filter segment that covers one shard's key range."""
    word_indices, masks = _bloom_bits(
        from_binary(entries["records"], _ENTRY_DTYPE)[0]["key"], n_words
    )
    start = word_indices.min()
    words = np.zeros(word_indices.max() + 1 - start, np.uint64)
    np.bitwise_or.at(words, word_indices - start, masks)
    return pa.table({"first": [int(start)], "words": [words.tobytes()]})


def _bloom_bits(keys: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's Bloom filter word index and its bit mask within that word."""
    return ((keys >> 32) * n_words >> 32).view(np.int64), 1 << (keys & 63) | 1 << (
        keys >> 6 & 63
    )


def _score_with_head(
    model: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's gains from the head entries, along with the keys to look up in the tail."""
    head = model.value["head"]
    tail_filter = model.value["tail_filter"]
    gains = head.gains

    def probe(
        positions: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, tuple]:
        """Return head indices, a mask of keys that may exist in head or tail, and (positions, keys) to look up."""
        indices = head.find(keys)
        may_exist = indices >= 0
        misses = np.flatnonzero(~may_exist)
        word_indices, masks = _bloom_bits(keys[misses], len(tail_filter))
        candidates = misses[tail_filter.take(word_indices) & masks == masks]
        may_exist[candidates] = True
        return indices, may_exist, (positions[candidates], keys[candidates])

    for block_id, docs in enumerate(
        iter_text_slices(batches, BLOCK_BYTES),
        start=TaskContext.get().partitionId() << 32,
    ):
        walk = TokenWalk(docs["text"])
        indices, may_exist, rare_words = probe(walk.positions, walk.tokens)
        columns = {
            "block": np.full(len(docs), block_id),
            "doc_id": docs["doc_id"],
            "n_tokens": np.diff(walk.offsets),
            "n_known": walk.per_text(indices >= 0).astype(np.int64),
            "word_gain": walk.per_text(gains[indices]),
        }
        indices, _, tail_lookups = probe(walk.positions, ~walk.tokens)
        columns["context_gain"], rare_followers = walk.per_text(gains[indices]), [
            tail_lookups
        ]
        for _ in range(model.value["depth"]):
            # An n-gram has an entry only if its suffix has one.
            walk.keep(may_exist)
            walk.descend()
            indices, may_exist, tail_lookups = probe(
                walk.positions, walk.follower_keys()
            )
            columns["context_gain"] += walk.per_text(gains[indices])
            rare_followers.append(tail_lookups)
        yield pa.record_batch(
            columns | _rare_key_columns(rare_words, rare_followers, walk.offsets)
        )


def _rare_key_columns(
    words: tuple, followers: list, offsets: np.ndarray
) -> dict[str, pa.Array]:
    """Dictionary-encode a block's rare keys, given (positions, keys) for its words and each depth's followers."""
    lookups = {
        "rare_words": words,
        "rare_followers": tuple(map(np.concatenate, zip(*followers, strict=True))),
    }
    distinct_keys, indices = np.unique(
        np.concatenate([keys for _, keys in lookups.values()]), return_inverse=True
    )
    columns = {}
    for (name, (positions, _)), key_indices in zip(
        lookups.items(), np.split(indices, [len(words[0])]), strict=True
    ):
        order = np.argsort(positions, kind="stable")
        columns[name] = to_binary(
            key_indices[order].astype(np.uint32),
            np.searchsorted(positions[order], offsets),
        )
    return columns | {
        "rare_keys": pa.array([distinct_keys.tobytes()] + [None] * (len(offsets) - 2))
    }


def _build_lookup_requests(
    n_shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Range-partition each block's rare keys into requests, so responses in shard order match the key order."""
    for batch in batches:
        for row in batch.to_pylist():
            keys = np.frombuffer(row["rare_keys"], np.uint64)
            yield pack_records(keys, (keys >> 32) * n_shards >> 32, row["block"])


def _lookup_in_shard(shard: tuple, questions: pa.Table, entries: pa.Table) -> pa.Table:
    """Return the gain of each requested key, or NaN if it has no entry."""
    keys, block_ids = unpack_records(questions, np.uint64)
    records, _ = from_binary(entries["records"], _ENTRY_DTYPE)
    indices = pd.Index(np.ascontiguousarray(records["key"])).get_indexer(keys)
    return pa.table(
        pack_records(
            np.append(records["gain"], np.nan)[indices], block_ids, shard[0].as_py()
        )
    )


def _finalize_scores(log_unit: float, scored: pa.Table, answers: pa.Table) -> pa.Table:
    """Add tail gains to a block's scores. `log_unit` is the log probability of an unknown word at the root."""
    gains, _ = unpack_records(answers.sort_by("sender"), np.float64)
    is_found, gains = ~np.isnan(gains), np.nan_to_num(gains)

    def sum_hits_and_gains(column: str) -> tuple[np.ndarray, np.ndarray]:
        indices, offsets = from_binary(scored[column], np.uint32)
        return segment_sums(is_found[indices], offsets).astype(np.int64), segment_sums(
            gains[indices], offsets
        )

    n_hits, tail_word_gain = sum_hits_and_gains("rare_words")
    base_score = (
        log_unit * scored["n_tokens"].to_numpy()
        + scored["word_gain"].to_numpy()
        + tail_word_gain
    )
    score = (
        base_score
        + scored["context_gain"].to_numpy()
        + sum_hits_and_gains("rare_followers")[1]
    )
    metrics = {
        "n_known": scored["n_known"].to_numpy() + n_hits,
        "base_score": base_score,
        "score": score,
    }
    return pa.table(
        {"doc_id": scored["doc_id"], "n_tokens": scored["n_tokens"]} | metrics
    )
