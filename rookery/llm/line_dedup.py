"""Remove boilerplate lines shared by many documents, such as menus, notices and footers.

Distinct line hashes are partitioned into shards. In each shard, a minimal perfect hash function indexes compact
arrays of fingerprints and counts. Documents probe those arrays, which avoids a self-join on lines.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.llm.arrays import find_sorted
from rookery.llm.columns import (
    row_key,
    make_text_udf,
    iter_text_slices,
    with_struct_fields,
    join_row_results,
)
from rookery.llm.perfect_hash import PerfectHash
from rookery.operators.keys import salted_lookup_join
from rookery.scratch import Workspace, stage

SHARD_LINES = 250_000

# Broadcast the index up to this size. Above it, shuffle the line hashes to the index shards instead.
BROADCAST_BYTES = 64 * 2**20
PROBES_PER_TASK = 1_000_000

_RESULT_SCHEMA = "text string, n_lines long, n_dropped long"
_LINES_SCHEMA = "doc_id long, text_hash long, line int, high long, low long"
_SHARD_SCHEMA = (
    "shard long, n_probes long, level_sizes array<long>, bits binary, fingerprints binary, counts binary, "
    "shared_slots binary, last_doc_ids binary"
)
_ARRAY_COLUMNS = ("bits", "fingerprints", "counts", "shared_slots", "last_doc_ids")
_MAX_COUNT = np.iinfo(np.uint16).max


class _HashedLines(NamedTuple):
    """Positions and key hashes of the lines in a batch that meet the minimum length."""

    row: np.ndarray
    line: np.ndarray
    high: np.ndarray
    low: np.ndarray


def drop_common_lines(
    docs: DataFrame, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """Remove common lines from `text`, and add `n_lines` (the original line count) and `n_dropped`.

    Texts are split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z lowercased.
    A key of at least `min_chars` code points that occurs in at least `min_documents` documents is dropped
    from all of them except the one with the largest id, which keeps every occurrence. A null or empty text
    counts as one empty line and is unchanged. Rows that share an id count as one document. Rows with a null
    id are neither counted nor modified.
    """
    if not 2 <= min_documents <= _MAX_COUNT:
        raise ValueError(f"min_documents must be between 2 and {_MAX_COUNT}.")
    docs_with_id = docs.filter(F.col("doc_id").isNotNull()).select(*row_key(), "text")
    with Workspace(docs.sparkSession) as workspace:
        lines = workspace.stage(
            docs_with_id.mapInArrow(partial(_hash_lines, min_chars), _LINES_SCHEMA)
        )
        index, n_shards = _build_index(lines, workspace)
        index_bytes = (
            index.select(F.sum(sum(F.length(name) for name in _ARRAY_COLUMNS))).first()[
                0
            ]
            or 0
        )
        if index_bytes <= BROADCAST_BYTES:
            shards = {shard["shard"]: shard for shard in index.toArrow().to_pylist()}
            shards_bc = docs.sparkSession.sparkContext.broadcast(shards)
            dedup_udf = make_text_udf(
                partial(_probe_and_drop, shards_bc, n_shards, min_chars, min_documents),
                _RESULT_SCHEMA,
            )
            return with_struct_fields(
                docs, dedup_udf("text", F.col("doc_id").cast("long"))
            )
        lines_to_drop = stage(
            _probe_partitioned_index(lines, index, n_shards, min_documents)
        )
    return join_row_results(
        docs,
        lines_to_drop,
        lambda result: make_text_udf(_drop_lines_by_number, _RESULT_SCHEMA)(
            "text", result["lines"]
        ),
    )


def _build_index(lines: DataFrame, workspace: Workspace) -> tuple[DataFrame, int]:
    """Return the index (one row per shard) and shard count. Common lines are pre-aggregated before each shuffle."""
    per_doc_counts = lines.groupBy("high", "low", "doc_id").agg(
        F.count("*").alias("n_probes")
    )
    aggs = (
        F.count("*").alias("n_docs"),
        F.max("doc_id").alias("last_doc_id"),
        F.sum("n_probes").alias("n_probes"),
    )
    line_counts = workspace.stage(per_doc_counts.groupBy("high", "low").agg(*aggs))
    n_shards = max(1, math.ceil(line_counts.count() / SHARD_LINES))
    by_shard = line_counts.withColumn("shard", F.pmod("high", F.lit(n_shards))).groupBy(
        "shard"
    )
    return workspace.stage(by_shard.applyInArrow(_build_shard, _SHARD_SCHEMA)), n_shards


def _build_shard(counted: pa.Table) -> pa.Table:
    high, low = _get_hash_halves(counted)
    perfect_hash = PerfectHash.build(high, low)
    slot_order = np.argsort(perfect_hash.slots(high, low))
    counts = np.minimum(counted["n_docs"].to_numpy(), _MAX_COUNT).astype(np.uint16)[
        slot_order
    ]
    # Most lines occur in only one document, so store the retaining document's id only for shared lines.
    shared_slots = np.flatnonzero(counts > 1)
    shard = {
        "shard": counted["shard"][0].as_py(),
        "n_probes": int(counted["n_probes"].to_numpy().sum()),
        "level_sizes": perfect_hash.level_sizes,
        "bits": perfect_hash.bits.tobytes(),
        "fingerprints": low.astype(np.uint16)[slot_order].tobytes(),
        "counts": counts.tobytes(),
        "shared_slots": shared_slots.astype(np.int32).tobytes(),
        "last_doc_ids": counted["last_doc_id"]
        .to_numpy()[slot_order[shared_slots]]
        .tobytes(),
    }
    return pa.Table.from_pylist([shard])


def _is_dropped(
    shard: Mapping,
    high: np.ndarray,
    low: np.ndarray,
    doc_ids: np.ndarray,
    min_docs: int,
) -> np.ndarray:
    """Probe one shard for lines to drop. The whole corpus is indexed, so fingerprints only guard against unseen lines."""
    slots = PerfectHash(
        np.frombuffer(shard["bits"], "<u8"), shard["level_sizes"]
    ).slots(high, low)
    is_indexed = (slots >= 0) & (
        np.frombuffer(shard["fingerprints"], np.uint16)[slots] == low.astype(np.uint16)
    )
    drop_mask = is_indexed & (
        np.frombuffer(shard["counts"], np.uint16)[slots] >= min_docs
    )
    shared_indices = find_sorted(
        np.frombuffer(shard["shared_slots"], np.int32),
        slots[drop_mask].astype(np.int32),
    )
    drop_mask[drop_mask] = (
        np.frombuffer(shard["last_doc_ids"], np.int64)[shared_indices]
        != doc_ids[drop_mask]
    )
    return drop_mask


def _probe_and_drop(
    shards: Broadcast,
    n_shards: int,
    min_chars: int,
    min_docs: int,
    texts: pa.Array,
    doc_ids: pa.Array,
) -> Iterable:
    lines = _extract_eligible_lines(texts, min_chars)
    line_doc_ids = doc_ids.fill_null(0).to_numpy()[lines.row]
    shard_ids = np.where(
        doc_ids.is_valid().to_numpy(False)[lines.row],
        lines.high.view(np.int64) % n_shards,
        -1,
    )
    drop_mask = np.zeros(len(line_doc_ids), bool)
    for shard_id, shard in shards.value.items():
        indices = np.flatnonzero(shard_ids == shard_id)
        drop_mask[indices] = _is_dropped(
            shard,
            lines.high[indices],
            lines.low[indices],
            line_doc_ids[indices],
            min_docs,
        )
    offsets = np.searchsorted(lines.row[drop_mask], np.arange(len(texts) + 1))
    return _drop_lines_by_number(
        texts, pa.ListArray.from_arrays(offsets, lines.line[drop_mask])
    )


def _probe_partitioned_index(
    lines: DataFrame, index: DataFrame, n_shards: int, min_docs: int
) -> DataFrame:
    """Return the line numbers to drop per row. Hot shards are replicated and their probes spread across replicas."""
    n_replicas = F.ceil(F.col("n_probes") / PROBES_PER_TASK)
    replicas = index.withColumn(
        "copy", F.explode(F.sequence(F.lit(0).cast("long"), n_replicas - 1))
    )
    replica_counts = stage(
        index.select(F.col("shard").alias("target"), n_replicas.alias("n_copies"))
    )
    probes = salted_lookup_join(
        lines.withColumn("target", F.pmod("high", F.lit(n_shards))),
        replica_counts,
        ["target"],
        ["doc_id"],
    )
    probes = probes.withColumn(
        "target_copy", F.pmod(F.xxhash64("doc_id", "line"), F.col("n_copies"))
    )

    def probe_shard(shard_probes: pa.Table, shard: pa.Table) -> pa.Table:
        drop_mask = _is_dropped(
            shard.to_pylist()[0],
            *_get_hash_halves(shard_probes),
            shard_probes["doc_id"].to_numpy(),
            min_docs,
        )
        return shard_probes.select(["doc_id", "text_hash", "line"]).filter(drop_mask)

    cogrouped = probes.groupBy("target", "target_copy").cogroup(
        replicas.groupBy("shard", "copy")
    )
    lines_to_drop = cogrouped.applyInArrow(
        probe_shard, "doc_id long, text_hash long, line int"
    )
    return lines_to_drop.groupBy("doc_id", "text_hash").agg(
        F.collect_set("line").alias("lines")
    )


def _drop_lines_by_number(texts: pa.Array, line_numbers: pa.Array) -> Iterable:
    cleaned_texts, n_lines, n_dropped = [], [], []
    for text, numbers in zip(texts.to_pylist(), line_numbers.to_pylist(), strict=True):
        to_drop = set(numbers or ())
        n_lines.append((text or "").count("\n") + 1)
        n_dropped.append(len(to_drop))
        cleaned_texts.append(
            "\n".join(
                line for i, line in enumerate(text.split("\n")) if i not in to_drop
            )
            if to_drop
            else text
        )
    return cleaned_texts, n_lines, n_dropped


def _hash_lines(
    min_chars: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in iter_text_slices(batches):
        lines = _extract_eligible_lines(docs["text"], min_chars)
        row_keys = {
            name: docs[name].take(lines.row) for name in ("doc_id", "text_hash")
        }
        hashes = {"high": lines.high.view(np.int64), "low": lines.low.view(np.int64)}
        yield pa.record_batch({**row_keys, "line": lines.line, **hashes})


def _extract_eligible_lines(texts: pa.Array, min_chars: int) -> _HashedLines:
    rows, line_numbers, digests = [], [], []
    for row, text in enumerate(texts.cast(pa.binary()).fill_null(b"").to_pylist()):
        # On bytes, `lower` and `strip` affect only ASCII. A UTF-8 code point takes at most four bytes.
        for line_number, key in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
            if (
                len(key) >= 4 * min_chars
                or len(key.decode(errors="replace")) >= min_chars
            ):
                rows.append(row)
                line_numbers.append(line_number)
                digests.append(xxhash.xxh3_128_digest(key))
    high, low = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2).T.copy()
    return _HashedLines(
        np.array(rows, np.int64), np.array(line_numbers, np.int32), high, low
    )


def _get_hash_halves(lines: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return lines["high"].to_numpy().view(np.uint64), lines["low"].to_numpy().view(
        np.uint64
    )
