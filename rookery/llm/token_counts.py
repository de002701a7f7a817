"""Byte-level BPE token counting that skips the merge step for known single tokens.

A vocabulary string does not necessarily encode to one token, because the merge rules may never produce it.
Each vocabulary string is therefore encoded up front, and those that yield a single token are recorded.
Pre-tokens in that set count as 1, and only the rest go through the BPE merges.
"""

import json
import os
import re
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from rookery.llm.arrays import from_binary, segment_sums, to_binary
from rookery.llm.columns import make_text_udf, with_struct_fields

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Each worker caches token counts for short chunks, and clears the cache once it exceeds this many entries.
_CHUNK_CACHE_SIZE = 500_000
_SHORT_CHUNK_BYTES = 48

# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


def count_tokens(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return `docs` with `n_tokens`, matching the `tokenizers` library's count without adding special tokens.

    `tokenizer_file` is a `tokenizers` JSON file for a byte-level BPE and defaults to the 50k vocabulary in
    TOKENIZER_DIR. Only the driver needs the file. A special token that appears in a text counts as 1, and null
    or empty text counts as 0. There is no truncation, padding or shuffle.
    """
    definition = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    _require_byte_level_bpe(json.loads(definition))
    # The broadcast size depends on the vocabulary, not on the corpus.
    vocabulary = {
        "definition": definition,
        "whole_tokens": single_token_strings(Tokenizer.from_str(definition)),
    }
    count_udf = make_text_udf(
        partial(
            _count_batch_tokens, docs.sparkSession.sparkContext.broadcast(vocabulary)
        ),
        "n_tokens long",
    )
    return with_struct_fields(docs, count_udf("text"))


def single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary strings that encode to exactly one token."""
    vocab = tokenizer.get_vocab(with_added_tokens=False)
    tokenize = tokenizer.model.tokenize
    return frozenset(string for string in vocab if len(tokenize(string)) == 1)


class _TokenCounter:
    """Counts tokens by splitting text into roughly word-sized chunks and tokenising each distinct chunk once."""

    def __init__(self, definition: str, single_tokens: frozenset[str]):
        tokenizer = Tokenizer.from_str(definition)
        added_tokens = sorted(
            (token.content for token in tokenizer.get_added_tokens_decoder().values()),
            key=len,
        )
        self._split_at_added = re.compile(
            "|".join(map(re.escape, reversed(added_tokens))) or "(?!)"
        ).split
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = tokenizer.model.tokenize
        self._whole = single_tokens
        self._remembered: dict[bytes, int] = {}
        self._begins_word = np.arange(256) > 0x20
        self._begins_word[
            _UNICODE_SPACE_LEAD_BYTES + [token.encode()[0] for token in added_tokens]
        ] = False

    def count(self, texts: pa.Array) -> np.ndarray:
        data, offsets = from_binary(texts)
        # A space before a visible character always starts a pre-token, so splitting there does not affect the count.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == 0x20) & self._begins_word[data[1:]]
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = to_binary(data, chunk_offsets).dictionary_encode()
        if len(self._remembered) > _CHUNK_CACHE_SIZE:
            self._remembered.clear()
        get_cached = self._remembered.get
        counts = [
            get_cached(chunk) or self._count_chunk(chunk)
            for chunk in chunks.dictionary.to_numpy(False)
        ]
        tokens_per_chunk = np.array(counts, np.int64)[chunks.indices.to_numpy()]
        return segment_sums(
            tokens_per_chunk, np.searchsorted(chunk_offsets, offsets)
        ).astype(np.int64)

    def _count_chunk(self, chunk: bytes) -> int:
        parts = self._split_at_added(chunk.decode(errors="replace"))
        n_tokens = len(parts) - 1
        for part in parts:
            for pre_token, _ in self._pre_tokenize(part):
                n_tokens += (
                    1 if pre_token in self._whole else len(self._merge(pre_token))
                )
        if len(chunk) <= _SHORT_CHUNK_BYTES:
            self._remembered[chunk] = n_tokens
        return n_tokens


def _count_batch_tokens(vocabulary: Broadcast, texts: pa.Array) -> list[np.ndarray]:
    # Workers keep their copy of a broadcast between tasks, so the counter is built once and its cache stays warm.
    worker_state = vocabulary.value
    if "counter" not in worker_state:
        worker_state["counter"] = _TokenCounter(
            worker_state["definition"], worker_state["whole_tokens"]
        )
    return [worker_state["counter"].count(texts)]


def _require_byte_level_bpe(definition: dict) -> None:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    uses_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    has_unsupported_options = (
        definition.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or model.get("dropout")
    )
    has_whitespace_tokens = any(
        token["lstrip"] or token["rstrip"] or " " in token["content"]
        for token in definition["added_tokens"]
    )
    if (
        model.get("type", "BPE") != "BPE"
        or not uses_byte_level_regex
        or has_unsupported_options
        or has_whitespace_tokens
    ):
        raise ValueError(
            "Token counts need a byte-level BPE that does not normalise its input."
        )
