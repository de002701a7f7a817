"""NumPy idioms that the operators' tasks share."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, so that every bit affects every other."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where segments of these lengths start when laid end to end, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the segment that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each segment as a float, 0 for an empty one."""
    sums = np.zeros(len(offsets) - 1)
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values, offsets[filled], dtype=np.float64)
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges from each start, of the matching length, laid end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of neighbouring rows that are equal in all columns."""
    changes = np.zeros(len(columns[0]) + 1, bool)
    changes[[0, -1]] = True
    for column in columns:
        changes[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(changes)


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that each weigh at most `limit`, or hold a single heavier element."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def find_sorted(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The place of each key in a sorted array, or -1."""
    if not len(table):
        return np.full(len(keys), -1)
    places = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[places] == keys, places, -1)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column whose cells hold the bytes of the segments of `values`."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(
    cells: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """The values in a binary or string column, laid end to end, and each cell's offset. Null is empty."""
    cells = cells.cast(pa.large_binary()).fill_null(b"")
    if isinstance(cells, pa.ChunkedArray):
        cells = cells.combine_chunks()
    _, offsets, data = cells.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        cells.offset : cells.offset + len(cells) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def argsort_with_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stable order of rows of non-negative integers, and the offsets of the runs of equal rows in it.

    NumPy sorts plain numbers several times faster than it sorts indexes. So the columns are packed into as
    few numbers as leave room for a row's index, and these are sorted from the least significant one up.
    """
    n_rows = len(columns[0])
    index_bits = n_rows.bit_length()
    indexes = np.arange(n_rows, dtype=np.uint64)
    digits = _pack_digits(columns, 64 - index_bits) if n_rows else [indexes]
    order = None
    for digit in digits:
        keyed = (digit if order is None else digit[order]) << index_bits
        keyed |= indexes
        keyed.sort()
        moves = (keyed & (2**index_bits - 1)).view(np.int64)
        order = moves if order is None else order[moves]
    return order, run_offsets(
        keyed >> index_bits, *(digit[order] for digit in digits[:-1])
    )


def merge_intervals(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Each group's union of intervals below 2^32, as sorted (groups, starts, ends) that neither overlap nor touch."""
    # Each group gets 2^32 places on one line, so that all are merged at once.
    names, numbers = np.unique(groups, return_inverse=True)
    starts = np.sort((numbers << 32) + starts)
    ends = np.sort((numbers << 32) + ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_gap[:-1]]
    ends = ends[is_gap[1:]]
    return names[starts >> 32], starts % 2**32, ends % 2**32


def _pack_digits(columns: tuple[np.ndarray, ...], digit_bits: int) -> list[np.ndarray]:
    """The bits in which the columns vary, cut into digits. The least significant digit comes first."""
    digits = [np.zeros(len(columns[0]), np.uint64)]
    used = 0
    for column in reversed(columns):
        values = column.astype(np.uint64)
        values -= values.min()
        n_bits = int(values.max()).bit_length()
        while n_bits > (room := digit_bits - used):
            digits[-1] |= (values & (2**room - 1)) << used
            digits.append(np.zeros_like(values))
            values >>= room
            n_bits, used = n_bits - room, 0
        values <<= used
        digits[-1] |= values
        used += n_bits
    return digits
