import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from rookery.llm import queries, tree_scoring
from rookery.llm.suffix_tree import DISCOUNT, fit_suffix_tree
from rookery.llm.tree_scoring import score_texts
from tests.llm.corpora import (
    assert_rows,
    make_documents_df,
    make_edge_case_rows,
    read_rows,
    tokenize,
)
from tests.support import assert_same_rows, records, collect_tuples

END_TOKEN = " "


class ReferenceSuffixTree:
    """Pure-Python reference implementation of the model, using word tuples and the default settings."""

    def __init__(self, texts):
        self.followers = defaultdict(Counter)
        for text, n_copies in Counter(texts).items():
            for history, token in self.steps(text):
                for start in range(len(history) + 1):
                    self.followers[history[start:]][token] += n_copies
        self.n_tokens = self.followers[()].total()
        selected_contexts = [
            context
            for context in self.followers
            if context and self.divergence(context) >= 5
        ]
        self.states = {()} | {
            context[start:]
            for context in selected_contexts
            for start in range(len(context))
        }

    @staticmethod
    def steps(text):
        tokens = [END_TOKEN, *tokenize(text), END_TOKEN]
        return [
            (tuple(tokens[max(0, i - 3) : i]), tokens[i]) for i in range(1, len(tokens))
        ]

    def escape(self, context):
        counts = self.followers[context]
        return (
            1
            - sum(count - DISCOUNT for count in counts.values() if count >= 3)
            / counts.total()
        )

    def probability(self, context, token):
        counts = self.followers[context]
        if not context:
            return (counts[token] + 1) / (self.n_tokens + len(counts) + 1)
        discounted_prob = (
            (counts[token] - DISCOUNT) / counts.total() if counts[token] >= 3 else 0
        )
        return discounted_prob + self.escape(context) * self.probability(
            context[1:], token
        )

    def divergence(self, context):
        counts, total = self.followers[context], 0
        for token, count in counts.items():
            leave_one_out_prob = (
                (count - 1 - DISCOUNT) / (counts.total() - 1) if count > 3 else 0
            )
            total += count * math.log(
                leave_one_out_prob / self.probability(context[1:], token)
                + self.escape(context)
            )
        return total

    def scores(self, text):
        ngrams = self.steps(text)
        longest_contexts = [
            next(history[i:] for i in range(4) if history[i:] in self.states)
            for history, _ in ngrams
        ]
        return (
            len(ngrams),
            sum(token in self.followers[()] for _, token in ngrams),
            sum(math.log10(self.probability((), token)) for _, token in ngrams),
            sum(
                math.log10(self.probability(state, token))
                for state, (_, token) in zip(longest_contexts, ngrams, strict=True)
            ),
        )


def phrases(seed):
    """Generate a mix of independent words and phrases whose last word needs a three-word context to predict."""
    return " ".join(
        random.Random(seed).choices(
            ["a", "B", "c", "d", "x of the y", "p of the q"], k=seed % 30
        )
    )


@pytest.mark.parametrize("head_entries", [12, 10**6])
def test_scores_match_reference_implementation(spark, monkeypatch, head_entries):
    monkeypatch.setattr(tree_scoring, "HEAD_ENTRIES", head_entries)
    monkeypatch.setattr(tree_scoring, "KEYS_PER_TASK", 2_000)
    training_rows = [
        (seed, phrases(seed)) for seed in range(200)
    ] + make_edge_case_rows()
    rows = training_rows + [
        (seed, f"{phrases(seed)} unseen of the y") for seed in range(300, 320)
    ]
    reference = ReferenceSuffixTree(text for _, text in training_rows)
    tree = fit_suffix_tree(make_documents_df(spark, training_rows))
    assert ("x", "of", "the") in reference.states and (
        "a",
        "b",
        "c",
    ) not in reference.states
    assert tree.states.count() == len(reference.states) - 1
    expected = [(doc_id, *reference.scores(text)) for doc_id, text in rows]
    assert_same_rows(
        collect_tuples(score_texts(make_documents_df(spark, rows), tree)), expected
    )


def test_rare_contexts_are_learnt_from_large_corpus_and_scored_from_shards(
    spark, monkeypatch
):
    # Each phrase occurs less than once per million tokens, and predicting its last word needs a three-word context.
    rare_phrases = [
        f"{first} of the {last}" for first, last in ["xy", "pq", "ef", "gh", "ij", "kl"]
    ]
    texts = ["a b c d " * 250] * 5_000 + rare_phrases * 4
    reference = ReferenceSuffixTree(texts)
    tree = fit_suffix_tree(make_documents_df(spark, list(enumerate(texts))))
    assert {("x",), ("x", "of", "the")} <= reference.states and (
        "x",
        "of",
    ) not in reference.states
    assert tree.states.count() == len(reference.states) - 1

    rows = list(
        enumerate(
            [
                "x of the y",
                "x of the q",
                "a b p of the q c d",
                "unseen x of the",
                "x",
                "",
                None,
            ]
        )
    )
    expected = [(doc_id, *reference.scores(text)) for doc_id, text in rows]
    monkeypatch.setattr(tree_scoring, "KEYS_PER_TASK", 20)
    monkeypatch.setattr(tree_scoring, "_TAIL_ENTRIES_PER_PART", 30)
    # A filter sized at one word produces many false positives: keys that are not in any shard.
    for head_entries, filter_words in [(0, 2**10), (12, 1)]:
        monkeypatch.setattr(tree_scoring, "HEAD_ENTRIES", head_entries)
        monkeypatch.setattr(tree_scoring, "_FILTER_WORDS", filter_words)
        assert_same_rows(
            collect_tuples(score_texts(make_documents_df(spark, rows), tree)), expected
        )


def test_scores_texts_shorter_than_max_context(spark):
    texts = ["x", "", None] * 20
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    reference = ReferenceSuffixTree(texts)
    expected = [(doc_id, *reference.scores(text)) for doc_id, text in enumerate(texts)]
    assert_same_rows(
        collect_tuples(score_texts(docs_df, fit_suffix_tree(docs_df))), expected
    )


def test_probabilities_sum_to_one_for_every_state():
    reference = ReferenceSuffixTree(map(phrases, range(200)))
    for state in reference.states:
        assert sum(
            reference.probability(state, token)
            for token in [*reference.followers[()], "unseen"]
        ) == pytest.approx(1)


def test_tree_trained_on_empty_corpus_scores_zero(spark):
    scored_df = score_texts(
        make_documents_df(spark, [(1, "a b"), (2, None)]),
        fit_suffix_tree(make_documents_df(spark, [])),
    )
    assert_rows(
        scored_df, "doc_id n_tokens n_known score", [(1, 3, 0, 0.0), (2, 1, 0, 0.0)]
    )


def test_job_fits_training_folds_only_and_beats_unigram_baseline_on_held_out_fold(
    spark, data_root
):
    texts = dict(read_rows(data_root / "sf0.01", "documents", "doc_id", "text"))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in [*tokenize(texts[doc_id]), END_TOKEN]
    )
    scored_rows = records(
        queries.language_model_scores(spark, str(data_root / "sf0.01")).filter(
            "held_out"
        )
    )
    assert {(row["doc_id"], row["train_tokens"]) for row in scored_rows} == {
        (doc_id, counts.total()) for doc_id in held_out_ids
    }
    for row in scored_rows:
        tokens = [*tokenize(texts[row["doc_id"]]), END_TOKEN]
        unigram_probs = (
            (counts[token] + 1) / (row["train_tokens"] + len(counts) + 1)
            for token in tokens
        )
        assert row["base_score"] == pytest.approx(
            sum(map(math.log10, unigram_probs)), rel=1e-11
        )
    assert sum(row["score"] - row["base_score"] for row in scored_rows) > 0
