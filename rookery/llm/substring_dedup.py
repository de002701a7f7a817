"""Exact substring deduplication across documents using suffix arrays.

Suffixes that start with the same byte window are adjacent in sort order. Within each such run, windows from
all but the earliest document are duplicates. Two preprocessing steps run before the sort without affecting
the result: identical texts are deduplicated, and candidate regions are partitioned into shards that have no
window in common.

Each shard is sorted in partitions small enough for one task, which fully resolves single-partition shards. For
skewed shards (e.g. a common footer), the earliest windows of each partition then go through a distributed sort.
"""

import math
from collections.abc import Iterable, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.llm.arrays import (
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
from rookery.llm.columns import (
    bind_group_function,
    row_key,
    make_text_udf,
    join_row_results,
)
from rookery.llm.parcels import PACKET_SCHEMA, pack_records, unpack_records
from rookery.llm.repeat_candidates import (
    FRAGMENTS_SCHEMA,
    REGION_DTYPE,
    find_candidate_regions,
    pack_fragments,
)
from rookery.llm.suffix_array import (
    Suffixes,
    SuffixSorter,
    DistributedText,
    suffix_order,
)
from rookery.llm.words import sliding_uint64
from rookery.operators.keys import lookup_join, salted_lookup_join
from rookery.scratch import Workspace, stage

# Approximate maximum text size sorted per task. Sorting needs about 200 bytes of memory per input byte.
TASK_BYTES = 600_000

# To bound disk usage, the distributed sort runs in waves that each shuffle about this fraction of the corpus.
WAVE_FRACTION = 0.75
MIN_WAVE_BYTES = 256 * 2**20

# Batch size for window comparisons, chosen to fit in the CPU cache.
_CACHED_WINDOWS = 2**12

_MAX_SYMBOL = 256
_SPANS_SCHEMA = "doc_id long, text_hash long, start long, end long"
_RESULT_SCHEMA = "removed array<struct<start: long, end: long>>, kept binary"


def remove_repeated_passages(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Return `docs` with `removed` (maximal duplicate (start, end) byte spans) and `kept` (the remaining bytes).

    A byte is removed if it lies in a substring of `min_bytes` UTF-8 bytes that also occurs in a document with a
    smaller id. Matches are computed on the original input and never span documents; repetition within a single
    document is preserved. A span may split a character, so `kept` is binary; it is empty for null or empty text.
    Rows with the same id are not deduplicated against each other. Rows with a null id are excluded from
    matching and left unchanged.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive.")
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    rows = rows.filter(
        F.col("doc_id").isNotNull() & (F.octet_length("text") >= min_bytes)
    )
    with Workspace(docs.sparkSession) as workspace:
        earliest = rows.groupBy("text").agg(F.min("doc_id").alias("doc_id"))
        full_span = F.lit(0).cast("long").alias("start"), F.octet_length("text").cast(
            "long"
        ).alias("end")
        unique_docs = workspace.stage(earliest.select(*row_key(), *full_span, "text"))
        duplicate_docs = workspace.stage(
            rows.select(*row_key(), *full_span).subtract(unique_docs.drop("text"))
        )
        n_bytes = unique_docs.select(F.sum("end")).first()[0] or 0
        fragments = find_candidate_regions(
            unique_docs.drop("start", "end"), n_bytes, min_bytes, workspace
        )
        workspace.discard(unique_docs)

        n_parts = F.ceil(F.sum("n_bytes") / TASK_BYTES).alias("n_parts")
        skewed_shards = workspace.stage(
            fragments.groupBy("shard").agg(n_parts).filter(F.col("n_parts") > 1)
        )
        partition_id = F.pmod(F.xxhash64("stretches"), F.col("n_parts"))
        partitions = (
            salted_lookup_join(fragments, skewed_shards, ["shard"], [])
            .withColumn("part", partition_id)
            .groupBy("shard", "part")
        )
        results = workspace.stage(
            partitions.applyInArrow(
                bind_group_function(_sort_in_task, min_bytes),
                f"{_SPANS_SCHEMA}, {FRAGMENTS_SCHEMA}",
            )
        )
        workspace.discard(fragments)

        spans = duplicate_docs.union(
            results.filter(F.col("shard").isNull()).select(duplicate_docs.columns)
        )
        if not skewed_shards.isEmpty():
            unresolved = results.filter(F.col("shard").isNotNull())
            wave_bytes = max(MIN_WAVE_BYTES, WAVE_FRACTION * n_bytes)
            spans = spans.union(
                _sort_across_tasks(unresolved, min_bytes, int(wave_bytes), workspace)
            )
        span_list = F.collect_list(F.struct("start", "end")).alias("spans")
        spans_by_doc = stage(spans.groupBy("doc_id", "text_hash").agg(span_list))
    return join_row_results(
        docs,
        spans_by_doc,
        lambda result: make_text_udf(_remove_spans, _RESULT_SCHEMA)(
            "text", result["spans"]
        ),
    )


class _WindowSuffixes(Suffixes):
    """Suffixes that start with a full window. Each record includes its document id and the window's digest."""

    def __init__(self, text: DistributedText, window: int, n_stretches: int):
        super().__init__(text, window)
        self.share = 1 - n_stretches * (window - 1) / text.length
        self.dtype = np.dtype(
            [*self.dtype.descr, ("doc_id", np.int64), ("digest", np.uint64)]
        )
        self._window = window

    def open(self, block: Mapping) -> dict:
        decoded = super().open(block)
        regions = np.frombuffer(block["stretches"], REGION_DTYPE)
        n_windows = regions["length"] - self._window + 1
        positions = concat_ranges(lengths_to_offsets(regions["length"])[:-1], n_windows)
        return decoded | {
            "positions": positions,
            "doc_ids": np.repeat(regions["doc_id"], n_windows),
        }

    def records(self, block: Mapping, indices: np.ndarray) -> np.ndarray:
        records = super().records(block, indices)
        records["doc_id"] = block["doc_ids"][indices]
        records["digest"] = self._digests(
            block["symbols"].astype(np.uint8), block["positions"][indices]
        )
        return records

    def repeats(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the suffix order, run offsets of equal windows, and a mask of windows seen in an earlier document."""
        order, _ = argsort_with_runs(self.n_smaller(records))
        runs = run_offsets(records["digest"][order])
        return order, runs, _is_later_duplicate(records["doc_id"][order], runs)

    def _digests(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Hash each window to 64 bits. Only adjacent digests are compared, so about 1 in 10^19 windows collides."""
        words = np.zeros((len(positions), -(-self._window // 8)), np.uint64)
        words.view(np.uint8)[:, : self._window] = sliding_window_view(
            data, self._window
        )[positions]
        digests = np.zeros(len(positions), np.uint64)
        for word in words.T:
            digests = mix64(digests ^ word)
        return digests


def _sort_in_task(window: int, pieces: pa.Table) -> pa.Table:
    """Return one partition's duplicate spans, plus its unresolved windows as fragments if the shard was split."""
    regions = from_binary(pieces["stretches"], REGION_DTYPE)[0]
    data = from_binary(pieces["data"])[0]
    lengths = regions["length"]
    order = suffix_order(_to_symbols(pieces), window)
    mask_run_lengths = np.column_stack(
        [lengths - (window - 1), np.full(len(lengths), window - 1)]
    ).ravel()
    is_window_start = np.repeat(np.tile([True, False], len(lengths)), mask_run_lengths)
    positions = order.compress(is_window_start.take(order))
    is_duplicate = _is_later_duplicate(
        np.repeat(regions["doc_id"], lengths).take(positions),
        _equal_runs(data, positions, window),
    )
    spans = _to_spans(window, regions, positions.compress(is_duplicate))
    unresolved, starts = _covered_regions(
        window, regions, positions[~is_duplicate & pieces["part"][0].is_valid]
    )
    unresolved_fragments = pack_fragments(
        np.full(len(unresolved), pieces["shard"][0].as_py()), unresolved, data, starts
    )
    return pa.concat_tables([spans, unresolved_fragments], promote_options="default")


def _equal_runs(data: np.ndarray, positions: np.ndarray, window: int) -> np.ndarray:
    """Return the offsets of runs of adjacent entries in `positions` whose windows are equal."""
    padded = np.concatenate([data, np.zeros(-len(data) % 8, np.uint8)])
    # Transpose to one row per byte alignment so that a window's 8-byte words are contiguous.
    words = sliding_uint64(padded).reshape(-1, 8).T.ravel()
    is_boundary = np.ones(len(positions) + 1, bool)
    for start in range(1, len(positions), _CACHED_WINDOWS):
        batch = positions[start - 1 : start + _CACHED_WINDOWS]
        word_indices = (batch & 7) * (len(padded) // 8) + (batch >> 3)
        differences = np.zeros(len(batch) - 1, np.uint64)
        for byte_offset in range(0, window, 8):
            word = words[byte_offset // 8 :].take(word_indices)
            differences |= (word[1:] ^ word[:-1]) << 8 * max(
                0, byte_offset + 8 - window
            )
        is_boundary[start : start + len(differences)] = differences != 0
    return np.flatnonzero(is_boundary)


def _is_later_duplicate(doc_ids: np.ndarray, runs: np.ndarray) -> np.ndarray:
    return doc_ids > np.repeat(np.minimum.reduceat(doc_ids, runs[:-1]), np.diff(runs))


def _sort_across_tasks(
    pieces: DataFrame, window: int, wave_bytes: int, workspace: Workspace
) -> DataFrame:
    def concat_fragments(fragments: pa.Table) -> pa.Table:
        arrays = {
            "symbols": _to_symbols(fragments),
            "stretches": from_binary(fragments["stretches"])[0],
        }
        return pa.table(
            {"block": fragments["block"][:1]}
            | {name: [values.tobytes()] for name, values in arrays.items()}
        )

    def build_spans(block: pa.Table, packets: pa.Table) -> pa.Table:
        regions, _ = from_binary(block["stretches"], REGION_DTYPE)
        return _to_spans(window, regions, unpack_records(packets, np.uint32)[0])

    n_bytes, n_regions = pieces.select(F.sum("n_bytes"), F.sum("n_stretches")).first()
    block_id = F.pmod(
        F.xxhash64("stretches"), F.lit(math.ceil(2 * n_bytes / TASK_BYTES))
    )
    by_block = pieces.withColumn("block", block_id).groupBy("block")
    blocks = workspace.stage(
        by_block.applyInArrow(
            concat_fragments, "block long, symbols binary, stretches binary"
        )
    )
    sorter = SuffixSorter(workspace, wave_bytes)
    text = sorter.rank_samples(DistributedText([blocks], n_bytes, _MAX_SYMBOL), window)
    windows = _WindowSuffixes(text, window, n_regions)
    waves = sorter.sort(
        text, windows, _compare_neighbours, f"{PACKET_SCHEMA}, digest long, doc_id long"
    )
    candidates = reduce(DataFrame.union, waves)

    unresolved = candidates.filter(F.col("digest").isNotNull())
    earliest = unresolved.groupBy("digest").agg(F.min("doc_id").alias("earliest"))
    boundary_duplicates = lookup_join(unresolved, earliest, ["digest"]).filter(
        F.col("doc_id") > F.col("earliest")
    )
    duplicates = candidates.filter(F.col("digest").isNull()).unionByName(
        boundary_duplicates.drop("earliest")
    )
    cogrouped = (
        blocks.select("block", "stretches")
        .groupBy("block")
        .cogroup(duplicates.groupBy("destination"))
    )
    return cogrouped.applyInArrow(build_spans, _SPANS_SCHEMA)


def _compare_neighbours(windows: _WindowSuffixes, parcels: pa.Table) -> pa.Table:
    """Return the positions of duplicate windows in one range of the suffix array.

    The first and last runs may continue in another range, so their earliest windows are returned as
    unresolved, along with their digest and document id.
    """
    records, block_ids = unpack_records(parcels, windows.dtype)
    order, runs, is_duplicate = windows.repeats(records)

    def pack_positions(rows: np.ndarray, resolved: bool) -> pa.Table:
        packets = pa.table(pack_records(records["place"][rows], block_ids[rows]))
        for name in ("digest", "doc_id"):
            value = None if resolved else records[name][rows[0]].astype(np.int64)
            packets = packets.append_column(
                name, pa.repeat(pa.scalar(value, pa.int64()), len(packets))
            )
        return packets

    boundary_runs = {slice(runs[0], runs[1]), slice(runs[-2], runs[-1])}
    unresolved = [
        pack_positions(order[run][~is_duplicate[run]], resolved=False)
        for run in boundary_runs
    ]
    return pa.concat_tables(
        [pack_positions(order[is_duplicate], resolved=True), *unresolved]
    )


def _to_symbols(pieces: pa.Table) -> np.ndarray:
    """Convert bytes to symbols by adding 1, since 0 is the end-of-string sentinel."""
    return from_binary(pieces["data"])[0].astype(np.min_scalar_type(_MAX_SYMBOL)) + 1


def _covered_regions(
    window: int, stretches: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the subregions covered by the windows at `positions`, and their start offsets within the block."""
    positions = np.sort(positions).astype(np.int64)
    offsets = lengths_to_offsets(stretches["length"])
    region_ids = offsets_to_segment_ids(np.searchsorted(positions, offsets))
    runs = run_offsets(region_ids, positions - np.arange(len(positions)))
    region_ids = region_ids[runs[:-1]]
    positions = positions[runs[:-1]]
    covered = stretches.take(region_ids)
    covered["start"] += positions - offsets[region_ids]
    covered["length"] = np.diff(runs) + window - 1
    return covered, positions


def _to_spans(window: int, stretches: np.ndarray, positions: np.ndarray) -> pa.Table:
    covered, _ = _covered_regions(window, stretches, positions)
    spans = {
        name: covered[name].astype(np.int64)
        for name in ("doc_id", "text_hash", "start")
    }
    return pa.table(spans | {"end": spans["start"] + covered["length"]})


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Iterable:
    data, offsets = from_binary(texts)
    bounds = (values.to_numpy() for values in spans.flatten().flatten())
    rows, starts, ends = merge_intervals(
        spans.value_parent_indices().to_numpy(), *bounds
    )
    merged = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    removed = pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(len(offsets))), merged
    )

    boundaries = np.concatenate(
        [
            [0],
            (np.column_stack([starts, ends]) + offsets[rows, None]).ravel(),
            [len(data)],
        ]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    n_removed = np.bincount(rows, ends - starts, len(texts)).astype(np.int64)
    return removed, to_binary(data[keep_mask], offsets - lengths_to_offsets(n_removed))
