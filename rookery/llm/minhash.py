"""Shingle sets, their MinHash signatures, and the sequential Bayesian test that compares signatures."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rookery.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    offsets_to_segment_ids,
)
from rookery.llm.words import split_words

# A signature stores 16 bits of each MinHash value, so a band of four packs into one 64-bit integer.
HASHES_PER_BAND = 4
HASHES_PER_BATCH = 32


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criterion: two texts match if their word shingles have Jaccard similarity >= `percent` / 100.

    A pair exactly at the threshold shares no LSH band with probability at most `miss_probability`. A pair is
    pruned only when the posterior probability that it meets the threshold falls below `miss_probability`.
    """

    shingle_words: int = 5
    percent: int = 75
    miss_probability: float = 1e-6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 30 <= self.percent <= 100
            or not 0 < self.miss_probability < 1
        ):
            raise ValueError(
                "Need shingle_words >= 1, percent from 30 to 100 and a miss probability under 1."
            )

    @property
    def n_hashes(self) -> int:
        """Signature length: enough bands to satisfy `miss_probability`, rounded up to whole batches."""
        band_miss_prob = 1 - (self.percent / 100) ** HASHES_PER_BAND
        n_bands = (
            math.log(self.miss_probability, band_miss_prob) if band_miss_prob else 1
        )
        return (
            math.ceil(n_bands * HASHES_PER_BAND / HASHES_PER_BATCH) * HASHES_PER_BATCH
        )

    def least_matches(self) -> list[int]:
        """Return the minimum cumulative hash matches a pair needs to remain a candidate after each batch.

        Under a uniform prior, m matches in n hashes give the similarity a Beta(m + 1, n - m + 1) posterior
        (Satuluri and Parthasarathy, "Bayesian locality sensitive hashing", 2012). Its mass above the
        threshold t equals the CDF of Binomial(n + 1, t) at m.
        """
        threshold = min(self.percent / 100, 1 - 1e-12)
        min_matches = []
        for trials in range(HASHES_PER_BATCH + 1, self.n_hashes + 2, HASHES_PER_BATCH):
            log_pmf = [
                math.log(math.comb(trials, m))
                + m * math.log(threshold)
                + (trials - m) * math.log1p(-threshold)
                for m in range(trials)
            ]
            min_matches.append(
                min(
                    trials - 1,
                    int(
                        np.searchsorted(
                            np.cumsum(np.exp(log_pmf)), self.miss_probability
                        )
                    ),
                )
            )
        return min_matches

    def reached(self, intersection_size, union_size):
        """Return whether the given intersection and union sizes meet the Jaccard threshold."""
        return 100 * intersection_size >= self.percent * union_size


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with offsets.

    A text shorter than `shingle_words` yields one shingle of all its words. A text with no words yields none.
    """
    words = split_words(texts)
    n_words = np.diff(words.offsets)
    # Zero-pad each text so that short texts still produce one full shingle.
    starts = words.offsets[:-1] + np.arange(len(texts)) * shingle_words
    padded = np.zeros(len(words.hashes) + (len(texts) + 1) * shingle_words, np.uint64)
    padded[concat_ranges(starts, n_words)] = words.hashes
    rolling_hashes = padded[:-shingle_words].copy()
    for step in range(1, shingle_words):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[step : step - shingle_words]
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    shingles = mix64(rolling_hashes[concat_ranges(starts, n_shingles)])
    offsets = lengths_to_offsets(n_shingles)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    run_starts = run_offsets(shingles, offsets_to_segment_ids(offsets))[:-1]
    return shingles[run_starts], np.searchsorted(run_starts, offsets)


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Return one signature row per set: the low 16 bits of its minimum under each of `n_hashes` permutations."""
    seeds = mix64(np.arange(1, n_hashes + 1, dtype=np.uint64) * GOLDEN_GAMMA)
    values = shingles.astype(np.uint32)
    non_empty = np.flatnonzero(np.diff(offsets))
    min_hashes = np.zeros((n_hashes, len(offsets) - 1), np.uint32)
    permuted = np.empty_like(values)
    for row, mask, factor in zip(
        min_hashes,
        (seeds >> 32).astype(np.uint32),
        seeds.astype(np.uint32) | 1,
        strict=True,
    ):
        np.bitwise_xor(values, mask, out=permuted)
        permuted *= factor
        row[non_empty] = np.minimum.reduceat(permuted, offsets[non_empty])
    return min_hashes.T.astype(np.uint16, order="C")


def prune_candidate_pairs(
    signatures: np.ndarray, left: np.ndarray, right: np.ndarray, min_matches: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs that meet `min_matches` after every batch. Pruned pairs skip the remaining batches."""
    matches = np.zeros(len(left), np.int64)
    for batch, threshold in zip(
        np.hsplit(signatures, len(min_matches)), min_matches, strict=True
    ):
        matches += (batch[left] == batch[right]).sum(axis=1)
        is_candidate = matches >= threshold
        left = left[is_candidate]
        right = right[is_candidate]
        matches = matches[is_candidate]
    return left, right
