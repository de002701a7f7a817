"""Group near-duplicate documents using MinHash LSH, a sequential Bayesian test and exact verification.

Identical shingle sets are deduplicated into one node. Nodes whose signatures match on a band share a bucket.
Buckets are split into tiles of bounded size. Within a tile, signatures are compared batch by batch, and the
remaining candidate pairs are verified on their full shingle sets. Pairs are never shuffled as individual
rows, and a tile emits only the edges that merge two of its components.

Oversized buckets would need many tiles, so they are pruned first, without losing any edges. Nodes that are in
a bucket only because of a shared passage are removed, and near duplicates of its most central node are
resolved against that node alone. The remaining nodes are compared with every node in the bucket.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_segment_ids,
    slices_by_weight,
    to_binary,
)
from rookery.llm.columns import row_key, make_text_udf, with_struct_fields
from rookery.llm.minhash import (
    HASHES_PER_BAND,
    Similarity,
    shingle_sets,
    compute_signatures,
    prune_candidate_pairs,
)
from rookery.models.pools import connected_components
from rookery.operators.keys import (
    HotKeySalter,
    get_latest_per_key,
    lookup_join,
    salted_lookup_join,
)
from rookery.scratch import Workspace, stage

# Buckets with more nodes than this are oversized and are split into chunks of about this size.
CHUNK_NODES = 256
PAIRS_AT_ONCE = 200_000

# A tile compares nodes either within one chunk or between its left and right chunks.
_LEFT, _RIGHT, _BOTH = 0, 1, 2


def near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return (doc_id, text_hash, n_shingles, component_id, kept) for each row of `docs`.

    `component_id` is the smallest id in the row's connected component, and `kept` is true if it equals `doc_id`.
    Words are split on ASCII whitespace, with A-Z lowercased. A text with no words has no shingles and never
    matches. A row with a null id never matches either; it is kept, with a null component.
    Rows that share an id are matched independently, each on its own text.
    """
    sketch_udf = make_text_udf(
        partial(_compute_sketches, similarity),
        "n_shingles long, digest binary, signature binary",
    )
    with Workspace(docs.sparkSession) as workspace:
        texts = docs.select(*row_key(), "text")
        sketches = workspace.stage(
            with_struct_fields(texts, sketch_udf("text", "doc_id")).drop("text")
        )
        representative = F.min(
            F.struct("doc_id", "text_hash", "n_shingles", "signature")
        ).alias("first")
        distinct_sketches = (
            sketches.filter(F.col("digest").isNotNull())
            .groupBy("digest")
            .agg(representative)
        )
        nodes = workspace.stage(
            distinct_sketches.select(
                F.monotonically_increasing_id().alias("node"), "digest", "first.*"
            )
        )

        members = (
            _EdgeFinder(texts, nodes, similarity, workspace)
            .components()
            .join(nodes.drop("signature"), "node", "right")
        )
        members = workspace.stage(
            members.select(
                "digest", "doc_id", F.coalesce("leader", "node").alias("leader")
            )
        )
        min_doc_ids = members.groupBy("leader").agg(F.min("doc_id").alias("smallest"))
        groups = salted_lookup_join(
            members, min_doc_ids, ["leader"], ["digest"]
        ).select("digest", "smallest")
        rows = salted_lookup_join(
            sketches.drop("signature"), groups, ["digest"], ["doc_id"]
        )
        component_id = F.coalesce("smallest", "doc_id")
        result_cols = component_id.alias("component_id"), component_id.eqNullSafe(
            F.col("doc_id")
        ).alias("kept")
        return stage(rows.select("doc_id", "text_hash", "n_shingles", *result_cols))


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Repeated rows are deduplicated too."""
    # Use a single non-null key column so that the deduplication and the join share one shuffle.
    groups = near_duplicate_groups(docs, similarity)
    keys_to_keep = groups.filter("kept").select(
        F.concat_ws(":", "doc_id", "text_hash").alias("key")
    )
    rows = docs.select(
        F.concat_ws(":", *row_key()).alias("key"), F.struct("*").alias("row")
    )
    deduplicated = get_latest_per_key(
        rows, ["key"], [F.col("row").dropFields("text").cast("string")]
    )
    return deduplicated.join(keys_to_keep, "key", "left_semi").select("row.*")


class _EdgeFinder:
    """Finds near-duplicate edges between `nodes`, staging intermediate tables in `workspace`."""

    def __init__(
        self,
        texts: DataFrame,
        nodes: DataFrame,
        similarity: Similarity,
        workspace: Workspace,
    ):
        self._similarity = similarity
        self._work = workspace
        band_bytes = 2 * HASHES_PER_BAND
        bands = nodes.withColumn(
            "band",
            F.explode(F.lit(list(range(similarity.n_hashes // HASHES_PER_BAND)))),
        )
        band_value = F.substring(
            "signature", F.col("band") * band_bytes + 1, band_bytes
        )
        entries = bands.select(
            F.xxhash64("band", band_value).alias("bucket"), "band", "node"
        )
        bucket_sizes = workspace.stage(
            entries.groupBy("bucket")
            .agg(F.count("*").alias("size"))
            .filter(F.col("size") > 1)
        )
        salter = HotKeySalter(bucket_sizes, ["bucket"], "salt", weight="size")
        self._entries = workspace.stage(
            salter.join(salter.deal(entries, ["node"]), bucket_sizes, "inner").drop(
                "salt"
            )
        )

        candidates = nodes.join(self._entries.select("node").distinct(), "node")
        candidate_texts = texts.join(
            candidates.drop("digest"), ["doc_id", "text_hash"]
        ).dropDuplicates(["doc_id", "text_hash"])
        shingle_set = make_text_udf(
            partial(_compute_shingle_sets, similarity), "shingles array<long>"
        )("text")
        self._sets = workspace.stage(
            with_struct_fields(candidate_texts, shingle_set).select(
                "node", "n_shingles", "signature", "shingles"
            )
        )

    def components(self) -> DataFrame:
        """Return connected components as (node, leader), for nodes with at least one edge."""
        small_buckets = self._entries.filter(F.col("size") <= CHUNK_NODES)
        tiles = _assign_tiles(
            small_buckets.withColumn("group", F.col("node")), F.lit(0), F.lit(0)
        )
        oversized = self._entries.filter(F.col("size") > CHUNK_NODES).drop("size")
        if oversized.isEmpty():
            return connected_components(self._links(tiles))

        oversized = self._work.stage(
            self._with_centres(
                oversized.join(self._loners(oversized), "node", "left_anti")
            )
        )
        star_components = self._work.stage(
            connected_components(self._links(_star_tiles(oversized)))
        )
        tiles = tiles.unionByName(
            self._remaining_tiles(_with_groups(oversized, star_components))
        )
        edges = self._links(_with_groups(tiles, star_components))
        return connected_components(
            edges.union(star_components.select("node", "leader"))
        )

    def _loners(self, oversized: DataFrame) -> DataFrame:
        """Return nodes with too many unique shingles to match any other node in the oversized buckets."""
        node_shingles = self._sets.join(oversized.select("node").distinct(), "node")
        by_shingle = node_shingles.select(
            "node", "n_shingles", F.explode("shingles").alias("shingle")
        ).groupBy("shingle")
        shingle_counts = by_shingle.agg(
            F.count("*").alias("n"),
            F.min("node").alias("node"),
            F.min("n_shingles").alias("size"),
        )
        unique_counts = (
            shingle_counts.filter(F.col("n") == 1)
            .groupBy("node", "size")
            .agg(F.count("*").alias("n_unique"))
        )
        return unique_counts.filter(
            ~self._similarity.reached(F.col("size") - F.col("n_unique"), F.col("size"))
        )

    def _with_centres(self, oversized: DataFrame) -> DataFrame:
        """Add each bucket's `size` and `centre`: its member in the most oversized buckets, likely the original."""
        oversized = self._work.stage(oversized)
        with_counts = oversized.join(
            oversized.groupBy("node").agg(F.count("*").alias("n_buckets")), "node"
        )
        centre = F.max(F.struct("n_buckets", "node"))["node"].alias("centre")
        buckets = self._work.stage(
            with_counts.groupBy("bucket").agg(centre, F.count("*").alias("size"))
        )
        return salted_lookup_join(oversized, buckets, ["bucket"], ["node"])

    def _remaining_tiles(self, oversized: DataFrame) -> DataFrame:
        """Build tiles for all chunk pairs in a bucket, except pairs entirely within its largest group."""
        group_sizes = oversized.groupBy("bucket", "group").agg(
            F.count("*").alias("n_nodes")
        )
        buckets = group_sizes.groupBy("bucket").agg(
            F.max(F.struct("n_nodes", "group"))["group"].alias("largest"),
            _n_chunks(F.max("n_nodes")).alias("n_closed"),
            _n_chunks(F.sum("n_nodes") - F.max("n_nodes")).alias("n_open"),
        )
        rows = salted_lookup_join(
            oversized,
            self._work.stage(buckets.filter("n_open > 0")),
            ["bucket"],
            ["node"],
            "inner",
        )
        in_largest_group = F.col("group") == F.col("largest")
        n_open = F.col("n_open")
        chunk = F.when(
            in_largest_group, n_open + _chunk_id(F.col("n_closed"))
        ).otherwise(_chunk_id(n_open))
        n_tiles = F.when(in_largest_group, n_open).otherwise(n_open + F.col("n_closed"))
        return _assign_tiles(
            rows.withColumn("other", F.explode(F.sequence(F.lit(0), n_tiles - 1))),
            chunk,
            F.col("other"),
        )

    def _links(self, tiles: DataFrame) -> DataFrame:
        """Return enough verified edges (a, b) to preserve the connectivity of all matches within the tiles."""
        with_signatures = lookup_join(
            tiles, self._sets.drop("shingles"), ["node"], "inner"
        )
        member = F.struct("side", "node", "group", "band", "n_shingles", "signature")
        tile_members = with_signatures.groupBy("tile").agg(
            F.collect_list(member).alias("members")
        )
        screen_fn = partial(
            _screen_candidates, self._similarity, self._similarity.least_matches()
        )
        candidates = tile_members.mapInArrow(
            screen_fn, "tile long, place int, node long, earlier binary"
        )
        with_shingles = lookup_join(
            candidates, self._sets.select("node", "shingles"), ["node"], "inner"
        )
        ordered = with_shingles.repartition("tile").sortWithinPartitions(
            "tile", "place"
        )
        return ordered.mapInArrow(
            partial(_verify_candidates, self._similarity), "a long, b long"
        )


def _star_tiles(oversized: DataFrame) -> DataFrame:
    """Build tiles that pair a bucket's centre with each chunk of its other nodes."""
    is_centre = F.col("node") == F.col("centre")
    n_chunks = _n_chunks(F.col("size"))
    other_chunks = F.when(is_centre, F.sequence(F.lit(0), n_chunks - 1)).otherwise(
        F.array(F.lit(-1))
    )
    rows = oversized.withColumns(
        {"group": F.col("node"), "other": F.explode(other_chunks)}
    )
    return _assign_tiles(
        rows, F.when(is_centre, -1).otherwise(_chunk_id(n_chunks)), F.col("other")
    )


def _assign_tiles(rows: DataFrame, chunk: Column, other: Column) -> DataFrame:
    tile = F.xxhash64("bucket", F.least(chunk, other), F.greatest(chunk, other))
    side = F.when(chunk < other, _LEFT).when(chunk > other, _RIGHT).otherwise(_BOTH)
    return rows.select(tile.alias("tile"), side.alias("side"), "band", "node", "group")


def _with_groups(rows: DataFrame, components: DataFrame) -> DataFrame:
    return (
        lookup_join(rows, components, ["node"])
        .withColumn("group", F.coalesce("leader", "node"))
        .drop("leader")
    )


def _n_chunks(n_nodes: Column) -> Column:
    return F.ceil(n_nodes / CHUNK_NODES).cast("int")


def _chunk_id(n_chunks: Column) -> Column:
    return F.pmod(F.hash("node"), n_chunks)


def _compute_sketches(
    similarity: Similarity, texts: pa.Array, doc_ids: pa.Array
) -> Iterable:
    shingles, offsets = shingle_sets(texts, similarity.shingle_words)
    sets = zip(
        np.split(shingles, offsets[1:-1]), doc_ids.is_valid().to_pylist(), strict=True
    )
    digests = [
        xxhash.xxh3_128_digest(shingle_set) if len(shingle_set) and has_id else None
        for shingle_set, has_id in sets
    ]
    signatures = compute_signatures(shingles, offsets, similarity.n_hashes)
    return (
        np.diff(offsets),
        digests,
        to_binary(
            signatures.ravel(), np.arange(len(signatures) + 1) * similarity.n_hashes
        ),
    )


def _compute_shingle_sets(similarity: Similarity, texts: pa.Array) -> Iterable:
    shingles, offsets = shingle_sets(texts, similarity.shingle_words)
    return [pa.ListArray.from_arrays(offsets, shingles.view(np.int64))]


def _screen_candidates(
    similarity: Similarity, least_matches: list[int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the nodes of pairs that pass screening, each with its preceding candidates' tile positions in `earlier`."""
    for batch in batches:
        tile_sizes = batch["members"].value_lengths().to_numpy().astype(np.int64)
        for tile_slice in slices_by_weight(tile_sizes**2 // 2, PAIRS_AT_ONCE):
            members = batch["members"][tile_slice].flatten()
            offsets = lengths_to_offsets(tile_sizes[tile_slice])
            tile_indices = offsets_to_segment_ids(offsets)
            positions = np.arange(len(members)) - offsets[tile_indices]
            later = np.repeat(np.arange(len(members)), positions)
            earlier = concat_ranges(offsets[tile_indices], positions)
            later, earlier = _filter_candidate_pairs(
                members, later, earlier, similarity, least_matches
            )
            earlier_positions = to_binary(
                positions[earlier].astype(np.uint16),
                np.searchsorted(later, np.arange(len(members) + 1)),
            )
            columns = [
                batch["tile"][tile_slice].take(tile_indices),
                positions.astype(np.int32),
                members.field("node"),
                earlier_positions,
            ]
            yield pa.record_batch(columns, ["tile", "place", "node", "earlier"]).take(
                np.union1d(later, earlier)
            )


def _filter_candidate_pairs(
    members: pa.StructArray,
    left: np.ndarray,
    right: np.ndarray,
    similarity: Similarity,
    least_matches: list[int],
) -> tuple[np.ndarray, np.ndarray]:
    side, group, band, size = (
        members.field(name).to_numpy()
        for name in ("side", "group", "band", "n_shingles")
    )
    signatures = from_binary(members.field("signature"), np.uint16)[0].reshape(
        len(members), -1
    )
    is_candidate = ((side[left] != side[right]) | (side[left] == _BOTH)) & (
        group[left] != group[right]
    )
    is_candidate &= similarity.reached(
        np.minimum(size[left], size[right]), np.maximum(size[left], size[right])
    )
    left, right = prune_candidate_pairs(
        signatures, left[is_candidate], right[is_candidate], least_matches
    )
    # A pair that shares several bands is verified only in the bucket of its first matching band.
    bands = signatures.view(np.uint64)
    is_first_band = (bands[left] == bands[right]).argmax(axis=1) == band[left]
    return left[is_first_band], right[is_first_band]


def _verify_candidates(
    similarity: Similarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify each tile's candidates by exact Jaccard similarity, skipping pairs that are already connected."""
    current_tile = None
    for batch in batches:
        edges = []
        sets = np.split(
            batch["shingles"].flatten().to_numpy(),
            np.cumsum(batch["shingles"].value_lengths())[:-1],
        )
        columns = (
            batch[name].to_pylist() for name in ("tile", "place", "node", "earlier")
        )
        for tile, position, node, earlier_positions, shingles in zip(
            *columns, sets, strict=True
        ):
            if tile != current_tile:
                current_tile, seen, components = tile, {}, {}
            shingles = shingles.view(np.uint64)
            seen[position], components[position] = (node, shingles), {position}
            for other in np.frombuffer(earlier_positions, np.uint16).tolist():
                if other not in components[position] and _meets_jaccard_threshold(
                    shingles, seen[other][1], similarity
                ):
                    edges.append((node, seen[other][0]))
                    smaller, larger = sorted(
                        (components[position], components[other]), key=len
                    )
                    larger |= smaller
                    components.update(dict.fromkeys(smaller, larger))
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"]
        )


def _meets_jaccard_threshold(
    first: np.ndarray, second: np.ndarray, similarity: Similarity
) -> bool:
    intersection_size = np.count_nonzero(
        second.take(np.searchsorted(second, first), mode="clip") == first
    )
    return similarity.reached(
        intersection_size, len(first) + len(second) - intersection_size
    )
