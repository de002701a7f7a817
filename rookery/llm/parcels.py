"""Shuffle small fixed-width records in bulk: each row is a packet of one task's records for one destination."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from rookery.llm.arrays import from_binary, run_offsets, to_binary

PACKET_SCHEMA = "destination long, sender long, records binary"

# A ShuffleBuffer flushes when its packets average about this size or it reaches the buffer limit.
_PACKET_BYTES = 2**13
_BUFFER_BYTES = 2**24


def make_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from the given field arrays."""
    records = np.empty(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def pack_records(
    records: np.ndarray, destinations: np.ndarray, sender: int = 0
) -> pa.RecordBatch:
    """Pack records into one `PACKET_SCHEMA` row per destination. Destinations must be non-negative integers."""
    destinations = destinations.astype(np.min_scalar_type(destinations.max(initial=0)))
    order = np.argsort(destinations, kind="stable")
    destinations = destinations[order]
    offsets = run_offsets(destinations)
    columns = {
        "destination": destinations[offsets[:-1]].astype(np.int64),
        "sender": np.full(len(offsets) - 1, sender),
        "records": to_binary(
            records.take(order).view(np.uint8), offsets * records.itemsize
        ),
    }
    return pa.record_batch(columns)


class ShuffleBuffer:
    """Buffers records into full packets so that the row count does not scale with the number of destinations."""

    def __init__(self, n_destinations: int):
        self._limit = min(n_destinations * _PACKET_BYTES, _BUFFER_BYTES)
        self._waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self._n_bytes = 0

    def add(
        self, records: np.ndarray, destinations: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Buffer the records, and yield packets if the size limit is reached."""
        self._waiting.append((records, destinations))
        self._n_bytes += records.nbytes
        if self._n_bytes >= self._limit:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        """Yield any buffered records as packets and clear the buffer."""
        if self._waiting:
            records, destinations = map(
                np.concatenate, zip(*self._waiting, strict=True)
            )
            self._waiting, self._n_bytes = [], 0
            yield pack_records(records, destinations)


def unpack_records(packets: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return the records in `packets` and the sender of each record."""
    records, offsets = from_binary(packets["records"], dtype)
    return records, np.repeat(packets["sender"].to_numpy(), np.diff(offsets))
