"""Find candidate regions for substring deduplication and shard them so that duplicates are co-located.

A window's anchor is its minimum-hash substring of about half the window length (Schleimer, Wilkerson and
Aiken, "Winnowing", 2003). Identical windows have identical anchors, and adjacent windows usually share one, so
anchors are sparse. A window whose anchor occurs in no other document has no cross-document duplicate and is
pruned. The remaining windows are sharded by their anchor's source document (the `home` column), which is the
earliest document containing that anchor. Identical windows therefore land in the same shard, and a copied
passage stays contiguous because its anchors have the same source document.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rookery.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary,
    merge_intervals,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    offsets_to_segment_ids,
    argsort_with_runs,
    to_binary,
)
from rookery.llm.columns import SLICE_BYTES, bind_group_function, iter_text_slices
from rookery.llm.parcels import PACKET_SCHEMA, ShuffleBuffer, make_records, pack_records
from rookery.llm.words import sliding_uint64
from rookery.operators.keys import salted_lookup_join
from rookery.scratch import Workspace

ANCHORS_PER_TASK = 300_000
ANCHORS_PER_SHARD = 10_000
TEXT_BYTES_PER_TASK = 8 * 2**20

# Regions, and the rows that store them, are chunked to about this size so that any shard can be split.
PIECE_BYTES = 2**15

# Number of windows hashed per batch, chosen to keep the hashes in the CPU cache.
_CACHED_HASHES = 2**15

# An anchor is common (a hot key) if it occurs this often across the documents of one slice. To avoid skew, only
# a marker with the earliest doc_id goes to the task that resolves its source document. The occurrences
# themselves get their source document from a join.
_COMMON_OCCURRENCES = 4

# An anchor covers the windows that start in [`first`, `end`). `hash` is initially its content hash, and is
# replaced by the hash of its source document id once the anchor is known to be shared.
_ANCHOR_DTYPE = np.dtype(
    [
        ("hash", np.uint32),
        ("first", np.uint32),
        ("end", np.uint32),
        ("doc_id", np.int64),
    ]
)
_SHARED_ANCHORS_SCHEMA = pa.schema(
    {
        "records": pa.binary(),
        "n_anchors": pa.int64(),
        "common_key": pa.int64(),
        "home": pa.int64(),
    }
)

REGION_DTYPE = np.dtype(
    [
        ("doc_id", np.int64),
        ("text_hash", np.int64),
        ("start", np.int32),
        ("length", np.int32),
    ]
)
FRAGMENTS_SCHEMA = (
    "shard long, data binary, stretches binary, n_bytes long, n_stretches long"
)


def find_candidate_regions(
    texts: DataFrame, n_bytes: int, window: int, workspace: Workspace
) -> DataFrame:
    """Return regions of `texts` (doc_id, text_hash, text) that cover every window shared by two documents.

    Each row holds regions from one shard, with their concatenated bytes in `data` and their locations in `stretches`.
    """
    n_tasks = max(1, math.ceil(n_bytes * min(1, 4 / window) / ANCHORS_PER_TASK))
    anchors = texts.select("doc_id", "text").mapInArrow(
        partial(_partition_anchors, window, n_tasks), PACKET_SCHEMA
    )
    salt = F.when(F.col("destination") == n_tasks, F.xxhash64("records") % n_tasks)
    groups = anchors.withColumn("salt", salt).groupBy("destination", "salt")
    shared = workspace.stage(
        groups.applyInArrow(
            bind_group_function(_find_shared_anchors, n_tasks),
            from_arrow_schema(_SHARED_ANCHORS_SCHEMA),
        )
    )
    common_anchors = shared.where(
        F.col("common_key").isNotNull() & F.col("home").isNull()
    ).drop("home")
    source_lookup = shared.where(F.col("home").isNotNull()).select("common_key", "home")
    resolved = shared.where(F.col("common_key").isNull()).unionByName(
        salted_lookup_join(common_anchors, source_lookup, ["common_key"], [])
    )

    n_shards = (
        1 + (shared.select(F.sum("n_anchors")).first()[0] or 0) // ANCHORS_PER_SHARD
    )
    n_parts = _next_prime(3 + n_bytes // TEXT_BYTES_PER_TASK)
    grouped_texts = texts.withColumn("part", F.pmod("doc_id", F.lit(n_parts))).groupBy(
        "part"
    )
    grouped_anchors = resolved.mapInArrow(
        partial(_route_to_documents, n_parts), PACKET_SCHEMA
    ).groupBy("destination")
    fragments = workspace.stage(
        grouped_texts.cogroup(grouped_anchors).applyInArrow(
            partial(_extract_regions, window, n_shards), FRAGMENTS_SCHEMA
        )
    )
    workspace.discard(shared)
    return fragments


def pack_fragments(
    shards: np.ndarray, stretches: np.ndarray, data: np.ndarray, starts: np.ndarray
) -> pa.Table:
    """Pack regions sorted by shard into `FRAGMENTS_SCHEMA` rows. `starts` holds their byte offsets in `data`."""
    byte_offsets = lengths_to_offsets(stretches["length"])
    boundaries = run_offsets(shards, byte_offsets[:-1] // PIECE_BYTES)
    fragments = {
        "shard": shards[boundaries[:-1]],
        "data": to_binary(
            data[concat_ranges(starts, stretches["length"])], byte_offsets[boundaries]
        ),
        "stretches": to_binary(
            stretches.view(np.uint8), boundaries * REGION_DTYPE.itemsize
        ),
        "n_bytes": np.diff(byte_offsets[boundaries]),
        "n_stretches": np.diff(boundaries),
    }
    return pa.table(fragments)


def _next_prime(number: int) -> int:
    """Return the smallest prime >= `number`. A prime modulus partitions ids evenly, even when they are strided."""
    while any(number % divisor == 0 for divisor in range(2, math.isqrt(number) + 1)):
        number += 1
    return number


def _partition_anchors(
    window: int, n_tasks: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash-partition anchors across tasks. Occurrences of common anchors bypass the tasks, tagged with a join key."""
    buffer = ShuffleBuffer(n_tasks)
    for docs in iter_text_slices(batches):
        for hashes, anchors in _iter_anchors(docs, window):
            tasks = ((hashes >> 32) * n_tasks >> 32).view(np.int64)
            runs = run_offsets(hashes)
            in_multiple_docs = (
                anchors["doc_id"][runs[:-1]] != anchors["doc_id"][runs[1:] - 1]
            )
            is_common = in_multiple_docs & (np.diff(runs) >= _COMMON_OCCURRENCES)
            bypass_mask = np.repeat(is_common, np.diff(runs))
            markers = runs[:-1][is_common]
            common_anchors = anchors[bypass_mask]
            offsets = lengths_to_offsets(np.diff(runs)[is_common])
            records = to_binary(
                common_anchors.view(np.uint8), offsets * _ANCHOR_DTYPE.itemsize
            )
            keys = _common_keys(tasks[markers], anchors[markers])
            yield pa.record_batch(
                {
                    "destination": np.full(len(markers), n_tasks),
                    "sender": keys,
                    "records": records,
                }
            )

            anchors["doc_id"][markers] = np.minimum.reduceat(
                common_anchors["doc_id"], offsets[:-1]
            )
            anchors["end"][markers], bypass_mask[markers] = 0, False
            shuffle_indices = np.flatnonzero(~bypass_mask)
            yield from buffer.add(anchors.take(shuffle_indices), tasks[shuffle_indices])
    yield from buffer.flush()


def _common_keys(tasks: np.ndarray | int, anchors: np.ndarray) -> np.ndarray:
    return tasks << 32 | anchors["hash"].astype(np.int64)


def _iter_anchors(
    docs: pa.RecordBatch, window: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the sorted 64-bit hashes and their anchor records for each slice of the text bytes."""
    data, offsets = from_binary(docs["text"])
    for start in range(0, len(data) - window + 1, SLICE_BYTES):
        boundaries, min_hashes = _anchor_runs(
            data[start : start + SLICE_BYTES + window - 1], offsets - start, window
        )
        boundaries += start
        row = np.searchsorted(offsets[1:-1], boundaries[:-1], "right")
        first, end = boundaries[:-1], np.minimum(
            boundaries[1:], offsets[row + 1] - window + 1
        )
        hashes, row, first, end = [
            values[first < end] for values in (mix64(min_hashes), row, first, end)
        ]

        order, _ = argsort_with_runs(hashes)
        hashes, row, first, end = hashes[order], row[order], first[order], end[order]
        # In periodic text an anchor repeats at short intervals, so merge those occurrences into one record.
        n_gaps = np.cumsum(first > np.roll(end, 1) + window)
        runs = run_offsets(hashes, row, n_gaps)
        hashes, row = hashes[runs[:-1]], row[runs[:-1]]
        window_ranges = {
            "first": first[runs[:-1]] - offsets[row],
            "end": end[runs[1:] - 1] - offsets[row],
        }
        yield hashes, make_records(
            _ANCHOR_DTYPE,
            hash=hashes,
            doc_id=docs["doc_id"].to_numpy()[row],
            **window_ranges,
        )


def _anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and anchor hashes of runs of windows that share an anchor and start in the same text."""
    n_windows, hashes = len(data) - window + 1, []
    is_boundary = np.zeros(n_windows + 1, bool)
    is_boundary[np.clip(offsets, 0, n_windows)] = True
    for start in range(0, n_windows, _CACHED_HASHES):
        min_hashes = _window_min_hashes(
            data[start : start + _CACHED_HASHES + window], window
        )
        is_boundary[start + 1 : start + len(min_hashes)] |= (
            min_hashes[1:] != min_hashes[:-1]
        )
        hashes.append(
            min_hashes.compress(
                is_boundary[start : min(start + _CACHED_HASHES, n_windows)]
            )
        )
    return np.flatnonzero(is_boundary), np.concatenate(hashes)


def _window_min_hashes(data: np.ndarray, window: int) -> np.ndarray:
    """Return the anchor hash of each window in `data`."""
    length = (window + 1) // 2
    length -= length % 8 if length > 8 else 0
    blocks = sliding_uint64(data) & (2 ** (8 * min(length, 8)) - 1)
    n_hashes = len(data) - length + 1
    hashes = blocks[:n_hashes] * GOLDEN_GAMMA
    for offset in range(8, length, 8):
        hashes ^= hashes >> 32
        hashes += blocks[offset : offset + n_hashes]
        hashes *= GOLDEN_GAMMA
    covered, n_candidates = 1, window - length + 1
    while covered < n_candidates:
        step = min(covered, n_candidates - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _find_shared_anchors(n_tasks: int, parcels: pa.Table) -> pa.Table:
    """Return shared anchors rehashed by source document, common anchor occurrences, and their source lookup rows."""
    task, (anchors, offsets) = parcels["destination"][0].as_py(), from_binary(
        parcels["records"], _ANCHOR_DTYPE
    )
    if task == n_tasks:
        parts = [
            {
                "records": parcels["records"],
                "n_anchors": np.diff(offsets),
                "common_key": parcels["sender"],
            }
        ]
    else:
        order, runs = argsort_with_runs(anchors["hash"])
        source_ids = np.repeat(
            np.minimum.reduceat(anchors["doc_id"][order], runs[:-1]), np.diff(runs)
        )
        is_marker = anchors["end"][order] == 0
        shared_indices = np.flatnonzero(
            np.repeat(np.diff(runs) > 1, np.diff(runs)) & ~is_marker
        )
        shared = anchors.take(order[shared_indices])
        shared["hash"] = mix64(source_ids[shared_indices].view(np.uint64))
        keys, first_indices = np.unique(
            _common_keys(task, anchors[order[is_marker]]), return_index=True
        )
        parts = [{"records": [shared.tobytes()], "n_anchors": [len(shared)]}]
        parts.append({"common_key": keys, "home": source_ids[is_marker][first_indices]})
    return pa.concat_tables(
        [_SHARED_ANCHORS_SCHEMA.empty_table(), *map(pa.table, parts)],
        promote_options="default",
    )


def _route_to_documents(
    n_parts: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        anchors, offsets = from_binary(batch["records"], _ANCHOR_DTYPE)
        anchors = anchors.copy()
        source_ids = batch["home"].take(offsets_to_segment_ids(offsets))
        anchors["hash"][source_ids.is_valid().to_numpy(False)] = mix64(
            source_ids.drop_null().to_numpy().view(np.uint64)
        )
        yield pack_records(anchors, anchors["doc_id"] % n_parts)


def _extract_regions(
    window: int, n_shards: int, texts: pa.Table, parcels: pa.Table
) -> pa.Table:
    anchors, _ = from_binary(parcels["records"], _ANCHOR_DTYPE)
    doc_ids, (data, offsets) = texts["doc_id"].to_numpy(), from_binary(texts["text"])
    order = np.argsort(anchors["doc_id"])
    lower, upper = (
        np.searchsorted(anchors["doc_id"][order], doc_ids, side)
        for side in ("left", "right")
    )
    anchors, row = anchors.take(
        order[concat_ranges(lower, upper - lower)]
    ), offsets_to_segment_ids(lengths_to_offsets(upper - lower))

    # With duplicate doc_ids, anchors from another text can point past the end of this one.
    end = np.minimum(anchors["end"] + (window - 1), np.diff(offsets)[row])
    in_bounds = anchors["first"] + window <= end
    shard_and_row = anchors["hash"].astype(np.int64) % n_shards * len(texts) + row
    shard_and_row, start, end = merge_intervals(
        shard_and_row[in_bounds], anchors["first"][in_bounds], end[in_bounds]
    )
    n_chunks = (end - start - window) // PIECE_BYTES + 1
    start = np.repeat(start, n_chunks) + PIECE_BYTES * concat_ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    length = np.minimum(np.repeat(end, n_chunks) - start, PIECE_BYTES + window - 1)
    shard, row = np.divmod(np.repeat(shard_and_row, n_chunks), len(texts))

    doc_keys = {"doc_id": doc_ids[row], "text_hash": texts["text_hash"].to_numpy()[row]}
    return pack_fragments(
        shard,
        make_records(REGION_DTYPE, **doc_keys, start=start, length=length),
        data,
        offsets[row] + start,
    )
