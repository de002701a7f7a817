"""Vectorized tokenization into 64-bit word hashes. Words are byte sequences delimited by ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rookery.llm.arrays import GOLDEN_GAMMA, from_binary, mix64

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)

# Words up to this many bytes are hashed in vectorized 8-byte chunks; the few longer ones are hashed individually.
_SHORT_WORD_BYTES = 32


class Words(NamedTuple):
    """Flattened words for a batch of texts. The words of text i span `offsets[i]` to `offsets[i + 1]`."""

    hashes: np.ndarray
    n_bytes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split each text into hashed words, lowercasing ASCII letters only."""
    data, text_offsets = from_binary(pc.ascii_lower(texts))
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    n_bytes = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
    return Words(
        _hash_spans(data, starts, n_bytes),
        n_bytes,
        np.searchsorted(starts, text_offsets),
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, n_bytes: np.ndarray
) -> np.ndarray:
    chunks = sliding_uint64(data)
    hashes = mix64(
        (chunks[starts] & _LOW_BYTE_MASKS[np.minimum(n_bytes, 8)])
        + n_bytes.view(np.uint64) * GOLDEN_GAMMA
    )
    pending = np.flatnonzero(n_bytes > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        n_remaining = n_bytes[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                chunks[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(n_remaining, 8)]
            )
        )
        pending = pending[n_remaining > 8]
    spans = zip(starts[pending].tolist(), n_bytes[pending].tolist(), strict=True)
    hashes[pending] = np.array(
        [xxhash.xxh3_64_intdigest(data[start : start + n]) for start, n in spans],
        np.uint64,
    )
    return hashes
