"""Word-level language model based on a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

States are contexts of up to `max_depth` words. A frequent context is retained if its next-word distribution
diverges from that of its suffix, or if it is a suffix of a longer retained context. Each word is predicted
from the longest retained suffix s of its history, using absolute discounting:

    P(w | s) = (count(s w) - DISCOUNT) / count(s) + escape(s) * P(w | s without its first word)

The first term is omitted for rare n-grams. At the root, P(w) = (count(w) + 1) / (N + V + 1).

Every n-gram is hashed to a 64-bit key, and the model is a lookup table on those keys. Each state and n-gram
stores a log-probability delta relative to its parent state, so traversal to the longest suffix reduces to a sum.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.llm.arrays import from_binary, mix64
from rookery.llm.columns import bind_group_function, iter_text_slices
from rookery.llm.parcels import PACKET_SCHEMA, make_records, pack_records
from rookery.llm.token_walk import (
    BLOCK_BYTES,
    KEYS_PER_TASK,
    TokenWalk,
    aggregate_by_key,
)
from rookery.operators.keys import lookup_join
from rookery.scratch import Workspace, stage
from rookery.session import settings_applied

DISCOUNT = 0.75

# AQE uses a shuffled hash join when partitions are within this threshold, and a sort-merge join otherwise.
HASH_JOIN_CONF = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}

_NGRAM_DTYPE = np.dtype([("key", np.uint64), ("context", np.uint64)])
# Most per-block counts are 1, so they compress very well in a separate column.
_COUNTED_PACKET_SCHEMA = f"{PACKET_SCHEMA}, counts binary"
_NGRAM_SCHEMA = "key long, context long, token long, count long"


@dataclass(frozen=True)
class SuffixTree:
    """Fitted model: `states` is (key, count, depth, log_escape); `entries` is (key, count, gain) per word or n-gram."""

    states: DataFrame
    entries: DataFrame
    n_tokens: int
    n_words: int


def fit_suffix_tree(
    docs: DataFrame, max_depth: int = 3, min_count: int = 3, min_gain: float = 5.0
) -> SuffixTree:
    """Fit a probabilistic suffix tree on all texts in `docs`.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended; null or empty text
    yields only the end token. Duplicate rows are counted each time. An n-gram gets its own probability if it
    occurs at least `min_count` times. Every context with such an n-gram is tested, regardless of corpus size.
    It passes if its count times the leave-one-out estimate of its divergence from its suffix is at least
    `min_gain` nats. The number of contexts grows with the corpus, so they are kept in DataFrames.
    """
    if min_count < 2:
        raise ValueError("Need min_count >= 2.")
    texts = docs.select("text")
    with Workspace(docs.sparkSession) as workspace, settings_applied(
        docs.sparkSession, HASH_JOIN_CONF
    ):
        n_bytes = texts.select(F.sum(F.octet_length("text"))).first()[0] or 0
        unigrams = workspace.stage(_count_ngrams(texts, 0, n_bytes // 20, min_count=1))
        n_tokens, n_words = unigrams.select(
            F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
        ).first()
        # A unigram's suffix and context are both the empty context.
        ngrams = unigrams.withColumn("suffix", F.col("context"))
        ngrams = ngrams.withColumn(
            "probability", (F.col("count") + 1) / (n_tokens + n_words + 1)
        )

        # The longest n-grams repeat least and need the most disk, so count them first while little else is staged.
        ngram_counts = [
            workspace.stage(_count_ngrams(texts, depth, n_tokens, min_count))
            for depth in range(max_depth, 0, -1)
        ]
        levels = []
        for counts in reversed(ngram_counts):
            ngrams = workspace.stage(
                _smooth(counts, ngrams.filter(F.col("count") >= min_count))
            )
            workspace.discard(counts)
            levels.append(ngrams)

        states, ngram_entries = _prune(levels, min_count, min_gain, workspace)
        entries = [
            unigrams.select("key", "count", F.log10(F.col("count") + 1).alias("gain")),
            *ngram_entries,
        ]
        empty_states = unigrams.select(
            "key", "count", F.lit(0).alias("depth"), F.lit(0.0).alias("log_escape")
        ).limit(0)
        tables = (
            stage(reduce(DataFrame.union, parts))
            for parts in ([empty_states, *states], entries)
        )
        return SuffixTree(*tables, n_tokens, n_words)


def _count_ngrams(
    texts: DataFrame, depth: int, n_expected: int, min_count: int
) -> DataFrame:
    """Count n-grams with a context of `depth` words, keeping those that occur at least `min_count` times."""
    n_tasks = max(
        texts.sparkSession.sparkContext.defaultParallelism, n_expected // KEYS_PER_TASK
    )
    packets = texts.mapInArrow(
        partial(_count_partial_ngrams, depth, n_tasks), _COUNTED_PACKET_SCHEMA
    )
    return packets.groupBy("destination").applyInArrow(
        bind_group_function(_merge_counts, min_count), _NGRAM_SCHEMA
    )


def _smooth(counts: DataFrame, lower_order: DataFrame) -> DataFrame:
    """Add each n-gram's smoothed `probability`, backoff probability (`inherits`) and backoff weight (`escape`).

    An n-gram's context and suffix occur at least as often as the n-gram itself, so `lower_order` contains both.
    """
    context_count = F.col("context_count")
    count = F.col("count")
    discounted_totals = counts.groupBy("context").agg(
        F.sum(count - DISCOUNT).alias("claimed")
    )
    context_lookup = lower_order.selectExpr(
        "key AS context", "suffix AS context_suffix", "count AS context_count"
    )
    contexts = (
        discounted_totals.join(context_lookup, "context")
        .withColumn("escape", 1 - F.col("claimed") / context_count)
        .drop("claimed")
    )
    backoff_lookup = lower_order.selectExpr(
        "context AS context_suffix", "token", "key AS suffix", "probability AS inherits"
    )
    joined = lookup_join(counts, contexts, ["context"], "inner")
    joined = lookup_join(joined, backoff_lookup, ["context_suffix", "token"], "inner")
    return joined.withColumn(
        "probability",
        (count - DISCOUNT) / context_count + F.col("escape") * F.col("inherits"),
    )


def _prune(
    levels: list[DataFrame], min_count: int, min_gain: float, workspace: Workspace
) -> tuple[list, list]:
    """Prune low-gain contexts and return the retained states and their n-gram entries for each depth."""
    context_count = F.col("context_count")
    count = F.col("count")
    backoff_term = F.col("escape") * F.col("inherits")
    # Under leave-one-out, n-grams at `min_count` get only the backoff term, which keeps noise from passing the test.
    discounted_term = F.when(
        count > min_count, (count - 1 - DISCOUNT) / (context_count - 1)
    ).otherwise(0)
    divergence = F.max(context_count * F.log("escape")) + F.sum(
        count * F.log1p(discounted_term / backoff_term)
    )

    state_cols = "context", "context_suffix", "context_count", "escape"
    states = []
    ngram_entries = []
    required_parents = None
    for depth, ngrams in reversed(list(enumerate(levels, start=1))):
        candidates = ngrams.groupBy(*state_cols).agg(
            (divergence >= min_gain).alias("passed")
        )
        if required_parents is not None:
            candidates = candidates.join(
                required_parents, "context", "left"
            ).withColumn("passed", F.coalesce("needed", "passed"))
        retained = workspace.stage(candidates.filter("passed").select(*state_cols))
        required_parents = retained.select(
            F.col("context_suffix").alias("context"), F.lit(True).alias("needed")
        ).distinct()
        states.append(
            retained.select("context", context_count, F.lit(depth), F.log10("escape"))
        )
        gains = ngrams.select(
            "context",
            "key",
            "count",
            F.log10(F.col("probability") / backoff_term).alias("gain"),
        )
        retained_gains = lookup_join(
            gains, retained.select("context"), ["context"], "left_semi"
        )
        ngram_entries.append(retained_gains.select("key", "count", "gain"))
    return states, ngram_entries


def _count_partial_ngrams(
    depth: int, n_tasks: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in iter_text_slices(batches, BLOCK_BYTES):
        walk = TokenWalk(docs["text"])
        for _ in range(depth):
            walk.descend()
        keys, row_indices, counts = aggregate_by_key(walk.follower_keys())
        destinations = (keys >> 32) * n_tasks >> 32
        packets = pack_records(
            make_records(_NGRAM_DTYPE, key=keys, context=walk.contexts[row_indices]),
            destinations,
        )
        yield packets.append_column(
            "counts", pack_records(counts.astype(np.uint32), destinations)["records"]
        )


def _merge_counts(min_count: int, parcels: pa.Table) -> pa.Table:
    records, _ = from_binary(parcels["records"], _NGRAM_DTYPE)
    keys, row_indices, counts = aggregate_by_key(
        records["key"], from_binary(parcels["counts"], np.uint32)[0]
    )
    is_frequent = counts >= min_count
    keys = keys[is_frequent]
    counts = counts[is_frequent]
    contexts = records["context"][row_indices[is_frequent]]
    columns = {
        "key": keys,
        "context": contexts,
        "token": keys ^ mix64(contexts),
        "count": counts,
    }
    return pa.table({name: values.view(np.int64) for name, values in columns.items()})
