"""Distributed suffix sorting with DC3, the difference cover modulo 3 (Kärkkäinen, Sanders and Burkhardt, 2006).

1. Sort the triples at positions not divisible by 3, and use their ranks as lexicographic names.
2. The names form a reduced text two thirds as long. Sort its suffixes recursively to rank the sampled suffixes.
3. Any two suffixes both reach sampled positions after a common shift of at most two symbols, so two symbols
   and two ranks per suffix are enough to merge the remaining suffixes with the sampled ones.

The text is a table of blocks, each an independent string. Suffixes are ordered by their first `depth` symbols
only, which limits the recursion to log3(depth) levels regardless of how repetitive the text is.

`suffix_order` sorts a single string in memory. `SuffixSorter` runs a sample sort across all blocks: records are
range-partitioned by sampled splitters, shuffled, and sorted in one task per range. Records equal to a splitter
need no sorting and are salted into one group per matching splitter. Groups therefore stay small however
frequent a triple or passage is, and their number does not grow with the number of blocks.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    run_offsets,
    argsort_with_runs,
)
from rookery.llm.columns import bind_group_function
from rookery.llm.parcels import (
    PACKET_SCHEMA,
    make_records,
    pack_records,
    unpack_records,
)
from rookery.scratch import Workspace

RANGE_RECORDS = 300_000

# These bound the sample collected to the driver. Once `_MAX_RANGES` is reached, ranges grow in size instead.
_MAX_RANGES = 2**17
_SAMPLES_PER_RANGE = 24

# `_STEPS[r]` is the shift that moves positions with remainders r and r + 1 (mod 3) both onto sampled positions.
_STEPS = np.array([1, 0, 2])

_RANK_DTYPE = np.dtype([("place", np.uint32), ("rank", np.uint32)])


class DistributedText(NamedTuple):
    """Text stored as (block, symbols) rows, plus `ranks` once the sample is ranked. Symbols and ranks are 1-based."""

    parts: list[DataFrame]
    length: int
    max_symbol: int
    max_rank: int = 0

    @property
    def blocks(self) -> DataFrame:
        return reduce(DataFrame.union, self.parts)


class SortItems(ABC):
    """Base class that defines how sort records are extracted from a block and compared."""

    dtype: np.dtype
    share: float

    def __init__(self, text: DistributedText, depth: int):
        self.symbol_type = np.min_scalar_type(text.max_symbol)
        self._base = text.max_symbol + 1
        self._n_leading = max(1, min(depth, int(63 / math.log2(self._base))))

    def open(self, block: Mapping) -> dict:
        """Decode and zero-pad the block's arrays, and add the `positions` of its items."""
        symbols = np.frombuffer(block["symbols"], self.symbol_type)
        padded = np.concatenate(
            [symbols, np.zeros(self._n_leading + 3, self.symbol_type)]
        )
        return {**block, "symbols": padded, "positions": np.arange(len(symbols))}

    def leads(self, block: Mapping, positions: np.ndarray) -> np.ndarray:
        """Pack the leading symbols at each position into an integer prefix key, which resolves most comparisons."""
        n_prefixes = len(block["symbols"]) - self._n_leading
        prefixes = block["symbols"][:n_prefixes].astype(np.uint64)
        for step in range(1, self._n_leading):
            prefixes *= self._base
            prefixes += block["symbols"][step : step + n_prefixes]
        return prefixes[positions]

    @abstractmethod
    def records(self, block: Mapping, indices: np.ndarray) -> np.ndarray:
        """Build sort records for the block's items at `indices`."""

    @abstractmethod
    def n_smaller(self, records: np.ndarray) -> np.ndarray:
        """Return the number of strictly smaller records for each record."""


class Triples(SortItems):
    """The triples at the sampled positions."""

    share = 2 / 3

    def __init__(self, text: DistributedText):
        super().__init__(text, depth=3)
        self.dtype = np.dtype(
            [("place", np.uint32), *((name, self.symbol_type) for name in "abc")]
        )

    def open(self, block: Mapping) -> dict:
        decoded = super().open(block)
        return decoded | {"positions": _sampled_positions(len(decoded["positions"]))}

    def records(self, block: Mapping, indices: np.ndarray) -> np.ndarray:
        positions = block["positions"][indices]
        symbols = block["symbols"]
        return make_records(
            self.dtype,
            place=indices,
            a=symbols[positions],
            b=symbols[1:][positions],
            c=symbols[2:][positions],
        )

    def n_smaller(self, records: np.ndarray) -> np.ndarray:
        order, runs = argsort_with_runs(records["a"], records["b"], records["c"])
        ranks = np.empty(len(records), np.int64)
        ranks[order] = np.repeat(runs[:-1], np.diff(runs))
        return ranks


class Suffixes(SortItems):
    """All suffixes of a text whose sampled suffixes are ranked.

    Each record holds two symbols and two ranks: `onward` is used to compare against suffixes with the next
    remainder modulo 3, and `backward` against those with the previous one.
    """

    share = 1.0

    def __init__(self, text: DistributedText, depth: int):
        super().__init__(text, depth)
        self._rank_type = np.min_scalar_type(text.max_rank)
        rank_fields = [("onward", self._rank_type), ("backward", self._rank_type)]
        self.dtype = np.dtype(
            [
                ("place", np.uint32),
                *rank_fields,
                ("a", self.symbol_type),
                ("b", self.symbol_type),
            ]
        )

    def open(self, block: Mapping) -> dict:
        decoded = super().open(block)
        length = len(decoded["positions"])
        ranks = np.zeros(length + 3, self._rank_type)
        ranks[1 : length + 1 : 3], ranks[2 : length + 1 : 3] = np.split(
            np.frombuffer(block["ranks"], self._rank_type), [(length + 2) // 3]
        )
        return decoded | {"ranks": ranks}

    def records(self, block: Mapping, indices: np.ndarray) -> np.ndarray:
        positions = block["positions"][indices]
        symbols = block["symbols"]
        ranks = block["ranks"]
        remainder = _modulo_3(positions)
        onward = ranks[positions + _STEPS[remainder]]
        backward = ranks[positions + np.roll(_STEPS, 1)[remainder]]
        return make_records(
            self.dtype,
            place=positions,
            onward=onward,
            backward=backward,
            a=symbols[positions],
            b=symbols[1:][positions],
        )

    def n_smaller(self, records: np.ndarray) -> np.ndarray:
        remainder = _modulo_3(records["place"])
        class_indices = [np.flatnonzero(remainder == r) for r in range(3)]
        class_records = [records.take(rows) for rows in class_indices]
        ranks = np.zeros(len(records), np.int64)
        for r, steps in enumerate(_STEPS):
            current_class, next_class = class_records[r], class_records[(r + 1) % 3]
            symbols = [
                np.concatenate([current_class[name], next_class[name]])
                for name in "ab"[:steps]
            ]
            order, runs = argsort_with_runs(
                *symbols,
                np.concatenate([current_class["onward"], next_class["backward"]]),
            )
            # Count within-class comparisons for the current class only; the next class has its own iteration.
            is_current = order < len(current_class)
            n_before = np.repeat(runs[:-1], np.diff(runs))
            counts = np.empty(len(order), np.int64)
            counts[order] = np.where(
                is_current, n_before, lengths_to_offsets(is_current)[n_before]
            )
            ranks[class_indices[r]] += counts[: len(current_class)]
            ranks[class_indices[(r + 1) % 3]] += counts[len(current_class) :]
        return ranks


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix positions sorted by their first `depth` symbols. All symbols must be positive."""
    length = len(symbols)
    padded = np.concatenate([symbols, np.zeros(3, symbols.dtype)])
    if depth <= 3:
        return argsort_with_runs(
            *(padded[step : step + length] for step in range(depth))
        )[0]
    shifted = (padded[step : step + length + 1] for step in range(3))
    order, runs = argsort_with_runs(
        *(np.concatenate([column[1::3], column[2::3]]) for column in shifted)
    )
    is_run_start = np.zeros(len(order), np.uint32)
    names = np.empty(len(order), np.uint32)
    is_run_start[runs[:-1]] = 1
    names[order] = np.cumsum(is_run_start, dtype=np.uint32)
    sampled = _sampled_positions(length).take(suffix_order(names, math.ceil(depth / 3)))

    # Induce the joint order of remainders 0 and 1 from the sample, then that of remainders 2 and 0 from the result.
    # The empty suffix sorts first in each order that includes its remainder, and is not returned.
    order_01 = _induce_order(symbols, sampled)
    order_02 = _induce_order(
        symbols, order_01 if length % 3 == 2 else np.concatenate([[length], order_01])
    )
    mod0_in_01, mod0_in_02 = (
        np.flatnonzero(_modulo_3(induced) == 0) for induced in (order_01, order_02)
    )
    mod0_ranks = mod0_in_01 + mod0_in_02 - np.arange(len(mod0_in_01))
    merged = np.empty(length, np.int64)
    is_sampled = np.ones(length, bool)
    merged[mod0_ranks], is_sampled[mod0_ranks] = order_01.take(mod0_in_01), False
    merged[np.flatnonzero(is_sampled)] = sampled[1:] if length % 3 else sampled
    return merged


def _induce_order(symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Given sorted suffix positions, induce the order of the suffixes that start one symbol earlier."""
    predecessors = positions[positions > 0] - 1
    sort_keys = np.left_shift(symbols.take(predecessors), 32, dtype=np.uint64)
    sort_keys |= np.arange(len(sort_keys), dtype=np.uint64)
    sort_keys.sort()
    sort_keys &= 2**32 - 1
    return predecessors.take(sort_keys.view(np.int64))


class SuffixSorter:
    """Distributed suffix sorter that stages tables in `workspace` and shuffles up to about `wave_bytes` per wave."""

    def __init__(self, workspace: Workspace, wave_bytes: int):
        self._work = workspace
        self._wave_bytes = wave_bytes

    def rank_samples(self, text: DistributedText, depth: int) -> DistributedText:
        """Return `text` with its sampled suffixes ranked by at least their first `depth` symbols."""
        triples = Triples(text)
        if depth <= 3:
            return self._with_ranks(text, *self._rank(text, triples))
        reduced_depth = math.ceil(depth / 3)
        names = self._names(text, triples)
        reduced = self.rank_samples(names, reduced_depth)
        self._work.discard(*names.parts)
        rank_result = self._rank(reduced, Suffixes(reduced, reduced_depth))
        self._work.discard(*reduced.parts)
        return self._with_ranks(text, *rank_result)

    def sort(
        self,
        text: DistributedText,
        items: SortItems,
        range_func: Callable[..., pa.Table],
        schema: str,
    ) -> list[DataFrame]:
        """Range-partition the items, call `range_func(items, packets)` on each range, and stage the results."""
        n_items = max(1.0, text.length * items.share)
        n_ranges = min(math.ceil(n_items / RANGE_RECORDS), _MAX_RANGES)
        splitters = _choose_splitters(text, items, n_ranges, n_items)
        n_waves = min(
            n_ranges, math.ceil(n_items * items.dtype.itemsize / self._wave_bytes)
        )
        results = []
        for wave in np.array_split(np.arange(2 * len(splitters.leads) + 1), n_waves):
            partition_func = partial(
                _partition_by_range, items, splitters, int(wave[0]), int(wave[-1])
            )
            by_range = text.blocks.mapInArrow(
                partition_func, f"{PACKET_SCHEMA}, salt long"
            ).groupBy("destination", "salt")
            results.append(
                self._work.stage(
                    by_range.applyInArrow(
                        bind_group_function(range_func, items), schema
                    )
                )
            )
        return results

    def _names(self, text: DistributedText, triples: Triples) -> DistributedText:
        """Build the reduced text. Triples that fit in 32 bits skip the sort, since packing preserves their order."""
        length = math.ceil(text.length * triples.share)
        max_name = (text.max_symbol + 1) ** 3
        if max_name < 2**32:
            packed = text.blocks.mapInArrow(
                partial(_pack_triples, triples, max_name), "block long, symbols binary"
            )
            return DistributedText([self._work.stage(packed)], length, max_name)
        ids_only = text._replace(parts=[text.blocks.select("block")])
        reduced = self._with_ranks(
            ids_only, *self._rank(text, triples), column="symbols"
        )
        return DistributedText(reduced.parts, length, reduced.max_rank)

    def _rank(
        self, text: DistributedText, items: SortItems
    ) -> tuple[list[DataFrame], float]:
        """Return per-block packets with each item's range and local rank, and their estimated size in bytes."""
        rank_dfs = self.sort(text, items, _rank_range, f"{PACKET_SCHEMA}, n_ranks long")
        return rank_dfs, text.length * items.share * _RANK_DTYPE.itemsize

    def _with_ranks(
        self,
        text: DistributedText,
        rank_dfs: list[DataFrame],
        n_bytes: float,
        column: str = "ranks",
    ) -> DistributedText:
        packets = reduce(DataFrame.union, rank_dfs)
        last_range, stride = packets.select(F.max("sender"), F.max("n_ranks")).first()
        max_rank = (last_range + 1) * stride
        attach_func = partial(
            _attach_ranks, column, stride, np.min_scalar_type(max_rank)
        )
        schema = text.blocks.withColumn(column, F.lit(None).cast("binary")).schema
        n_waves = math.ceil(n_bytes / self._wave_bytes)
        parts = []
        for wave in range(n_waves):
            blocks = text.blocks.filter(F.col("block") % n_waves == wave).groupBy(
                "block"
            )
            packets_by_block = packets.filter(
                F.col("destination") % n_waves == wave
            ).groupBy("destination")
            parts.append(
                self._work.stage(
                    blocks.cogroup(packets_by_block).applyInArrow(attach_func, schema)
                )
            )
        self._work.discard(*rank_dfs)
        return text._replace(parts=parts, max_rank=max_rank)


class _Splitters(NamedTuple):
    """Sorted range boundaries. Range 2i lies just below splitter i; range i + j ties with splitters i to j - 1."""

    records: np.ndarray
    leads: np.ndarray


def _choose_splitters(
    text: DistributedText, items: SortItems, n_ranges: int, n_items: float
) -> _Splitters:
    if n_ranges == 1:
        return _Splitters(np.zeros(0, items.dtype), np.zeros(0, np.uint64))
    sample_func = partial(
        _sample_records, items, min(1.0, n_ranges * _SAMPLES_PER_RANGE / n_items)
    )
    sample = text.blocks.mapInArrow(
        sample_func, "records binary, leads binary"
    ).toArrow()
    records = from_binary(sample["records"], items.dtype)[0]
    prefixes = from_binary(sample["leads"], np.uint64)[0]
    indices = np.argsort(items.n_smaller(records))[
        np.arange(1, n_ranges) * len(records) // n_ranges
    ]
    return _Splitters(records[indices], prefixes[indices])


def _sample_records(
    items: SortItems, rate: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _decode_blocks(items, batches):
        rng = np.random.default_rng(block["block"])
        n_items = len(block["positions"])
        indices = rng.integers(n_items, size=rng.binomial(n_items, rate))
        records = items.records(block, indices)
        prefixes = items.leads(block, block["positions"][indices])
        yield pa.record_batch(
            {"records": [records.tobytes()], "leads": [prefixes.tobytes()]}
        )


def _partition_by_range(
    items: SortItems,
    splitters: _Splitters,
    first: int,
    last: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield packets of each block's records in ranges `first` to `last`, salted to spread out hot keys."""
    bounds = np.concatenate(
        [np.zeros(1, np.uint64), splitters.leads, np.full(1, 2**64 - 1, np.uint64)]
    )
    for block in _decode_blocks(items, batches):
        prefixes = items.leads(block, block["positions"])
        indices = np.flatnonzero(
            (prefixes >= bounds[first // 2]) & (prefixes <= bounds[last // 2 + 1])
        )
        records = items.records(block, indices)
        prefixes = prefixes[indices]
        n_below = np.searchsorted(splitters.leads, prefixes)
        range_ids = 2 * n_below
        prefix_ties = np.flatnonzero(bounds[1:][n_below] == prefixes)
        ranks = items.n_smaller(
            np.concatenate([records.take(prefix_ties), splitters.records])
        )
        record_ranks = ranks[: len(prefix_ties)]
        splitter_ranks = np.sort(ranks[len(prefix_ties) :])
        range_ids[prefix_ties] = np.searchsorted(
            splitter_ranks, record_ranks, "left"
        ) + np.searchsorted(splitter_ranks, record_ranks, "right")
        splitter_runs = run_offsets(splitter_ranks)
        n_salts = np.ones(2 * len(splitter_ranks) + 1, np.int64)
        n_salts[splitter_runs[:-1] + splitter_runs[1:]] = np.diff(splitter_runs)
        packets = pack_records(records, range_ids, block["block"])
        destinations = packets["destination"].to_numpy()
        start, end = np.searchsorted(destinations, [first, last + 1])
        yield packets.append_column(
            "salt", pa.array(block["block"] % n_salts[destinations])
        )[start:end]


def _rank_range(items: SortItems, parcels: pa.Table) -> pa.Table:
    records, block_ids = unpack_records(parcels, items.dtype)
    ranks = items.n_smaller(records)
    rank_packets = pack_records(
        make_records(_RANK_DTYPE, place=records["place"], rank=ranks),
        block_ids,
        parcels["destination"][0].as_py(),
    )
    return pa.table(rank_packets).append_column(
        "n_ranks", [np.full(len(rank_packets), ranks.max() + 1)]
    )


def _attach_ranks(
    column: str, stride: int, dtype: np.dtype, block: pa.Table, parcels: pa.Table
) -> pa.Table:
    rank_records, range_ids = unpack_records(parcels, _RANK_DTYPE)
    ranks = np.empty(len(rank_records), dtype)
    ranks[rank_records["place"]] = range_ids * stride + rank_records["rank"] + 1
    return block.append_column(column, [[ranks.tobytes()]])


def _pack_triples(
    triples: Triples, max_name: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _decode_blocks(triples, batches):
        names = (triples.leads(block, block["positions"]) + 1).astype(
            np.min_scalar_type(max_name)
        )
        yield pa.record_batch({"block": [block["block"]], "symbols": [names.tobytes()]})


def _decode_blocks(
    items: SortItems, batches: Iterable[pa.RecordBatch]
) -> Iterator[dict]:
    for batch in batches:
        for row in range(len(batch)):
            yield items.open(batch[row : row + 1].to_pylist()[0])


def _sampled_positions(length: int) -> np.ndarray:
    """Return positions 1 mod 3, then 2 mod 3. Each half ends in a zero-padded triple that acts as its terminator."""
    return np.concatenate([np.arange(1, length + 1, 3), np.arange(2, length + 1, 3)])


def _modulo_3(values: np.ndarray) -> np.ndarray:
    # NumPy vectorises division by a constant, but not the modulo operation.
    return values - values // 3 * 3
