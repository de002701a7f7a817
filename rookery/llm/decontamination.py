"""Detect benchmark contamination in documents using approximate string matching.

An item may differ from a passage by up to k edits. If it is split into k + 1 pieces, at least one must match
exactly (the pigeonhole principle). Exact piece matches therefore give every candidate position, and
candidates are verified with Myers' bit-parallel edit distance.

Items generated from the same template share pieces, so a boilerplate phrase makes all of them candidates. A
cheap lower bound on the distance prunes such candidates before verification, with no false negatives.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.llm.columns import row_key, make_text_udf, join_row_results
from rookery.scratch import Workspace, stage

# Limits the broadcast size. Larger benchmarks are sharded, with one pass over the documents per shard.
SHARD_CHARS = 2_000_000

_MATCHES = "array<struct<item_id: long, distance: int>>"


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, error_percent: int = 7, min_chars: int = 20
) -> DataFrame:
    """Add `matches`, the sorted (item_id, distance) of each benchmark item in the text, and a `contaminated` flag.

    Both sides are case-folded, and whitespace runs are collapsed to one space. An item of n characters matches
    a passage within `error_percent` * n // 100 insertions, deletions or substitutions, and `distance` is the
    minimum edit distance. Null items never match, nor do items shorter than `min_chars` characters, which could
    occur in any text by chance. Items that share an id are reported once, with the minimum distance. Null and
    empty texts are never flagged. Each row is evaluated on its own text, regardless of its id. A single-shard
    benchmark needs no shuffle; matches from multiple shards are joined back to the documents once.
    """
    if not 0 <= error_percent < 50:
        raise ValueError("error_percent must be at least 0 and under 50.")
    items = (
        benchmark.filter(F.col("text").isNotNull())
        .select(F.col("item_id").cast("long"), "text")
        .distinct()
    )
    n_shards = math.ceil(
        (items.select(F.sum(F.length("text") + 1)).first()[0] or 0) / SHARD_CHARS
    )

    def match_shard(shard_df: DataFrame) -> Column:
        index = _index_pieces(shard_df.collect(), error_percent, max(1, min_chars))
        search_fn = partial(
            _search_texts, docs.sparkSession.sparkContext.broadcast(index)
        )
        return make_text_udf(search_fn, f"matches {_MATCHES}")("text")["matches"]

    if n_shards <= 1:
        result_df = docs.withColumn("matches", match_shard(items))
    else:
        matches_df = _search_by_shard(docs, items, n_shards, match_shard)
        result_df = join_row_results(
            docs,
            matches_df,
            lambda result: F.struct(result["matches"].alias("matches")),
        )
    result_df = result_df.withColumn(
        "matches", F.sort_array(F.coalesce("matches", F.array().cast(_MATCHES)))
    )
    return result_df.withColumn("contaminated", F.size("matches") > 0)


def normalize(text: str) -> str:
    """Case-fold and collapse whitespace so that items and documents can be compared."""
    return " ".join(text.casefold().split())


def substring_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between `pattern` and any substring of `text`.

    The current column of the distance matrix is encoded as two bit vectors, for its positive and negative
    vertical deltas (Myers, "A fast bit-vector algorithm for approximate string matching", 1999).
    """
    char_masks: dict[str, int] = defaultdict(int)
    for position, char in enumerate(pattern):
        char_masks[char] |= 1 << position
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = (all_rows_mask + 1) >> 1
    vertical_pos, vertical_neg = all_rows_mask, 0
    min_distance = distance = len(pattern)
    for char in text:
        match_mask = char_masks[char] | vertical_neg
        diagonal_zero = (
            ((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos
        ) | match_mask
        horizontal_pos = vertical_neg | (all_rows_mask ^ (diagonal_zero | vertical_pos))
        horizontal_neg = vertical_pos & diagonal_zero
        if horizontal_pos & last_row_mask:
            distance += 1
        elif horizontal_neg & last_row_mask:
            distance -= 1
            min_distance = min(min_distance, distance)
        horizontal_pos <<= 1
        vertical_neg = horizontal_pos & diagonal_zero & all_rows_mask
        vertical_pos = (
            horizontal_neg << 1 | ~(horizontal_pos | diagonal_zero)
        ) & all_rows_mask
    return min_distance


def count_missing_fragments(pattern: str, text: str, width: int) -> int:
    """Count pattern fragments missing from `text`. Each needs an edit, giving a lower bound on `substring_distance`."""
    return sum(
        pattern[start : start + width] not in text
        for start in range(0, len(pattern), width)
    )


def _search_by_shard(
    docs: DataFrame,
    items: DataFrame,
    n_shards: int,
    match_shard: Callable[[DataFrame], Column],
) -> DataFrame:
    """Return (doc_id, text_hash, matches) for rows that contain an item. Each pass writes its matches, not the text."""
    # The (item_id, text) pairs are distinct, so frequent ids or texts cannot skew a shard.
    shard_expr = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
    with Workspace(docs.sparkSession) as workspace:
        items, shard_results = workspace.stage(items), []
        for shard_id in range(n_shards):
            matches_df = docs.select(
                *row_key(),
                match_shard(items.filter(shard_expr == shard_id)).alias("matches"),
            )
            shard_results.append(
                workspace.stage(
                    matches_df.select("doc_id", "text_hash", F.inline("matches"))
                )
            )
        by_item = reduce(DataFrame.union, shard_results).groupBy(
            "doc_id", "text_hash", "item_id"
        )
        by_row = by_item.agg(F.min("distance").alias("distance")).groupBy(
            "doc_id", "text_hash"
        )
        return stage(
            by_row.agg(F.collect_list(F.struct("item_id", "distance")).alias("matches"))
        )


def _index_pieces(
    items: Iterable[tuple], percent: int, min_chars: int
) -> tuple[list, ahocorasick.Automaton]:
    """Return the distinct patterns as (ids, text, max edits) and an Aho-Corasick automaton over their pieces.

    The automaton maps each piece to its (pattern index, end offset) pairs.
    """
    ids_by_text = defaultdict(set)
    for item_id, text in items:
        ids_by_text[normalize(text)].add(item_id)
    patterns = [
        (ids, text, percent * len(text) // 100)
        for text, ids in ids_by_text.items()
        if len(text) >= min_chars
    ]
    postings_by_piece = defaultdict(list)
    for pattern_index, (_, text, max_edits) in enumerate(patterns):
        for start, end in pairwise(
            len(text) * i // (max_edits + 1) for i in range(max_edits + 2)
        ):
            postings_by_piece[text[start:end]].append((pattern_index, end))
    automaton = ahocorasick.Automaton()
    for piece, postings in postings_by_piece.items():
        automaton.add_word(piece, postings)
    automaton.make_automaton()
    return patterns, automaton


def _search_texts(index: Broadcast, texts: pa.Array) -> list[list]:
    patterns, automaton = index.value
    normalized = map(normalize, texts.fill_null("").to_pylist())
    return [
        [
            _find_items_in_text(text, patterns, automaton) if patterns else []
            for text in normalized
        ]
    ]


def _find_items_in_text(
    text: str, patterns: list, automaton: ahocorasick.Automaton
) -> list[tuple]:
    starts_by_pattern = defaultdict(set)
    for last_char_index, postings in automaton.iter(text):
        for pattern_index, end in postings:
            starts_by_pattern[pattern_index].add(last_char_index + 1 - end)
    distances: dict[int | None, int] = {}
    for pattern_index, starts in starts_by_pattern.items():
        item_ids, pattern, max_edits = patterns[pattern_index]
        passages = {
            text[window]
            for window in _merge_candidate_windows(
                sorted(starts), len(pattern), max_edits
            )
        }
        fragment_width = max(1, len(pattern) // (2 * max_edits + 2))
        candidates = (
            passage
            for passage in passages
            if count_missing_fragments(pattern, passage, fragment_width) <= max_edits
        )
        distance = min(
            (substring_distance(pattern, passage) for passage in candidates),
            default=max_edits + 1,
        )
        if distance <= max_edits:
            distances |= {
                item_id: min(distance, distances.get(item_id, distance))
                for item_id in item_ids
            }
    return list(distances.items())


def _merge_candidate_windows(
    starts: list[int], length: int, max_edits: int
) -> Iterator[slice]:
    """Yield the windows around the candidate start offsets, merged so that no character is verified twice."""
    window_start = starts[0] - max_edits
    window_end = starts[0] + length + max_edits
    for start in starts[1:]:
        if start - max_edits > window_end:
            yield slice(max(0, window_start), window_end)
            window_start = start - max_edits
        window_end = start + length + max_edits
    yield slice(max(0, window_start), window_end)
