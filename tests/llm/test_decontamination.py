import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rookery.llm import decontamination, queries
from rookery.llm.decontamination import (
    find_benchmark_items,
    count_missing_fragments,
    normalize,
    substring_distance,
)
from tests.llm.corpora import assert_rows, make_documents_df, generate_text, read_rows


def make_benchmark_df(spark, rows):
    return make_documents_df(spark, rows).withColumnRenamed("doc_id", "item_id")


def reference_edit_distance(pattern, text):
    column = list(range(len(pattern) + 1))
    min_distance = column[-1]
    for text_char in text:
        previous, column = column, [0]
        for row, pattern_char in enumerate(pattern):
            column.append(
                min(
                    previous[row] + (pattern_char != text_char),
                    previous[row + 1] + 1,
                    column[row] + 1,
                )
            )
        min_distance = min(min_distance, column[-1])
    return min_distance


def add_typos(text, n_edits, rng):
    """Apply `n_edits` random character deletions, substitutions or insertions to `text`."""
    for _ in range(n_edits):
        index = rng.randrange(len(text))
        text = (
            text[:index] + rng.choice(["", "#", "#" + text[index]]) + text[index + 1 :]
        )
    return text


@settings(deadline=None)
@given(st.text("abé", max_size=90), st.text("abé", max_size=90))
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    assert substring_distance(pattern, text) == reference_edit_distance(pattern, text)


@settings(deadline=None)
@given(st.text("abé", max_size=40), st.text("abé", max_size=60), st.integers(1, 8))
def test_missing_fragment_count_is_lower_bound_on_edit_distance(pattern, text, width):
    assert count_missing_fragments(pattern, text, width) <= reference_edit_distance(
        pattern, text
    )


def test_verifies_only_quoted_item_when_items_share_a_prefix(monkeypatch):
    prefix = "which of the following statements"
    verified = []
    items = [(seed, f"{prefix} {generate_text(seed, 20)}") for seed in range(200)]

    def spy_substring_distance(pattern, text):
        verified.append(pattern)
        return substring_distance(pattern, text)

    monkeypatch.setattr(decontamination, "substring_distance", spy_substring_distance)
    index = decontamination._index_pieces([*items, (900, items[5][1].upper())], 7, 20)
    matches = decontamination._find_items_in_text(
        f"{prefix} {generate_text(999, 50)} {items[5][1]}", *index
    )
    assert sorted(matches) == [(5, 0), (900, 0)] and verified == [items[5][1]]


@pytest.mark.parametrize("shard_chars", [100, 10**6])
def test_indexed_search_matches_brute_force(spark, monkeypatch, shard_chars):
    monkeypatch.setattr(decontamination, "SHARD_CHARS", shard_chars)
    rng = random.Random(0)
    items = [generate_text(seed, 5 + 4 * seed) for seed in range(4)] + [
        "ab ba " * 8 + "a"
    ]

    def make_text(seed):
        leaked_items = (
            add_typos(item, rng.randrange(len(item) // 6), rng)
            for item in rng.choices(items, k=2)
        )
        return generate_text(100 + seed, rng.randrange(20)).join(leaked_items)

    def brute_force_matches(text):
        distances = (
            (i, substring_distance(item, normalize(text)))
            for i, item in enumerate(items)
        )
        return [
            {"item_id": i, "distance": distance}
            for i, distance in distances
            if distance <= len(items[i]) // 10
        ]

    rows = [(seed, make_text(seed)) for seed in range(500)]
    result = find_benchmark_items(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, enumerate(items)),
        error_percent=10,
    )
    assert_rows(
        result,
        "doc_id matches",
        [(doc_id, brute_force_matches(text)) for doc_id, text in rows],
    )


@pytest.mark.parametrize("shard_chars", [40, 10**6])
def test_ignores_case_whitespace_and_blank_short_or_duplicate_items(
    spark, monkeypatch, shard_chars
):
    monkeypatch.setattr(decontamination, "SHARD_CHARS", shard_chars)
    item = "Which öne of these is the larger moon?"
    items = make_benchmark_df(
        spark,
        [
            (1, item),
            (1, item),
            (1, item + "!"),
            (2, None),
            (3, " "),
            (4, "of"),
            (None, "z" * 30),
        ],
    )
    rows = [
        (1, "Q: " + item.upper().replace(" ", " \n")),
        (2, "one of these"),
        (3, None),
        (None, "z" * 30),
    ]
    expected = [
        (1, [{"item_id": 1, "distance": 0}]),
        (2, []),
        (3, []),
        (None, [{"item_id": None, "distance": 0}]),
    ]
    assert_rows(
        find_benchmark_items(make_documents_df(spark, rows), items),
        "doc_id matches",
        expected,
    )


def test_items_with_same_id_are_distributed_across_shards_and_reported_once(
    spark, monkeypatch
):
    texts = [generate_text(seed, 10) for seed in range(300)]
    shard_sizes = []
    index_pieces = decontamination._index_pieces

    def spy_index_pieces(items, *args):
        shard_sizes.append(len(items))
        return index_pieces(items, *args)

    monkeypatch.setattr(decontamination, "_index_pieces", spy_index_pieces)
    monkeypatch.setattr(decontamination, "SHARD_CHARS", sum(map(len, texts)) // 2)
    docs = make_documents_df(
        spark, [(1, " ".join(texts)), (1, " ".join(texts)), (1, "clean")]
    ).selectExpr("*", "0 AS matches")
    result = find_benchmark_items(
        docs, make_benchmark_df(spark, [(7, text) for text in texts])
    )
    assert_rows(
        result,
        "matches contaminated",
        [([{"item_id": 7, "distance": 0}], True)] * 2 + [([], False)],
    )
    assert sum(shard_sizes) == 300 and max(shard_sizes) < 150


@pytest.mark.parametrize("items", [[], [(1, "short")]])
def test_flags_no_documents_without_usable_items(spark, items):
    result = find_benchmark_items(
        make_documents_df(spark, [(1, "short")]), make_benchmark_df(spark, items)
    )
    assert_rows(result, "contaminated", [(False,)])


def test_job_flags_sample_documents_containing_benchmark_items(spark, data_root):
    data_dir = data_root / "sf0.01"
    items = [normalize(text) for (text,) in read_rows(data_dir, "benchmark", "text")]
    rows = [
        (doc_id, normalize(text))
        for doc_id, text in read_rows(data_dir, "documents", "doc_id", "text")
    ]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in rows]
    assert_rows(
        queries.decontamination(spark, str(data_dir)), "doc_id contaminated", expected
    )
