"""Hash tokens and their contexts to 64-bit keys for suffix tree fitting and scoring."""

import numpy as np
import pandas as pd
import pyarrow as pa

from rookery.llm.arrays import GOLDEN_GAMMA, mix64, segment_sums
from rookery.llm.words import split_words

# Texts are processed in blocks of about this size, and keys are pre-aggregated per block before any shuffle.
BLOCK_BYTES = 4 * 2**20
KEYS_PER_TASK = 500_000

# The end-of-text token is also used as the start-of-text token. The empty context has key 0.
_END_TOKEN_HASH = GOLDEN_GAMMA


class TokenWalk:
    """Vectorised tree traversal from the root to the longest known context of each token in a batch of texts."""

    def __init__(self, texts: pa.Array):
        words = split_words(texts)
        self._sequence = np.insert(words.hashes, words.offsets, _END_TOKEN_HASH)
        self.offsets = words.offsets + np.arange(len(words.offsets))
        self.tokens = self._sequence[1:]
        self.positions = np.arange(len(self.tokens))
        self.contexts = np.zeros(len(self.tokens), np.uint64)
        self._depth = 0

    def follower_keys(self) -> np.ndarray:
        """Return the n-gram key (context followed by token) for each active token."""
        return mix64(self.contexts) ^ self.tokens[self.positions]

    def descend(self) -> None:
        """Extend each context by one word, dropping tokens whose context already reaches the start of the text."""
        if self._depth:
            self.positions = self.positions[
                self._sequence[self.positions + 1 - self._depth] != _END_TOKEN_HASH
            ]
        contexts = self._sequence[self.positions - self._depth]
        for distance in reversed(range(self._depth)):
            contexts = mix64(contexts) ^ self._sequence[self.positions - distance]
        self.contexts, self._depth = contexts, self._depth + 1

    def keep(self, mask: np.ndarray) -> None:
        """Filter the active tokens to those selected by `mask`."""
        self.positions, self.contexts = self.positions[mask], self.contexts[mask]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` (one per active token) by text."""
        return segment_sums(values, np.searchsorted(self.positions, self.offsets))


def aggregate_by_key(
    keys: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, with a representative row index and the total weight for each."""
    codes, unique_keys = pd.factorize(keys)
    row_indices = np.empty(len(unique_keys), np.int64)
    row_indices[codes] = np.arange(len(keys))
    return (
        unique_keys,
        row_indices,
        np.bincount(codes, weights, len(unique_keys)).astype(np.int64),
    )
