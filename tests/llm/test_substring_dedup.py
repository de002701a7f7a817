import random

import numpy as np
import pyarrow as pa
import pytest

from rookery.llm import repeat_candidates, substring_dedup, suffix_array
from rookery.llm.substring_dedup import remove_repeated_passages
from rookery.llm.suffix_array import SuffixSorter, DistributedText, Triples
from rookery.scratch import Workspace
from tests.llm.corpora import (
    assert_rows,
    make_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    read_rows,
)
from tests.support import collect_tuples


@pytest.fixture
def many_small_tasks(monkeypatch):
    """Lower the size limits so a small corpus spans multiple slices, shards, blocks, ranges and waves."""
    monkeypatch.setattr(suffix_array, "RANGE_RECORDS", 500)
    monkeypatch.setattr(substring_dedup, "MIN_WAVE_BYTES", 150_000)
    monkeypatch.setattr(repeat_candidates, "SLICE_BYTES", 7_000)
    monkeypatch.setattr(repeat_candidates, "ANCHORS_PER_TASK", 3_000)
    monkeypatch.setattr(repeat_candidates, "ANCHORS_PER_SHARD", 100)
    monkeypatch.setattr(repeat_candidates, "TEXT_BYTES_PER_TASK", 30_000)
    monkeypatch.setattr(substring_dedup, "TASK_BYTES", 2_500)
    monkeypatch.setattr(repeat_candidates, "PIECE_BYTES", 300)


def brute_force_dedup(rows, width):
    rows, first_doc_by_window = [
        (doc_id, (text or "").encode()) for doc_id, text in rows
    ], {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for start in range(len(data) - width + 1):
            first_doc_by_window.setdefault(data[start : start + width], doc_id)
    for doc_id, data in rows:
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - width + 1 if doc_id is not None else 0):
            if first_doc_by_window[data[start : start + width]] < doc_id:
                duplicate_mask[start : start + width] = True
        boundaries = (
            np.flatnonzero(np.diff(duplicate_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        spans = [{"start": start, "end": end} for start, end in boundaries]
        yield doc_id, spans, np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()


def test_sampled_suffixes_are_ranked_in_lexicographic_order(spark, monkeypatch):
    monkeypatch.setattr(suffix_array, "RANGE_RECORDS", 100)
    rng, depth = random.Random(0), 27
    strings = [
        rng.choices([1, 2], [9, 1], k=length) for length in (1, 2, 3, 4, 600, 601, 602)
    ] + [[1] * 500]
    symbols = [np.array(string, np.uint16).tobytes() for string in strings]
    blocks_df = spark.createDataFrame(
        pa.table({"block": range(len(strings)), "symbols": symbols})
    )
    with Workspace(spark) as workspace:
        text = SuffixSorter(workspace, 10**9).rank_samples(
            DistributedText([blocks_df], sum(map(len, strings)), 60_000), depth
        )
        ranked_prefixes = []
        for block_id, ranks in collect_tuples(text.blocks, "block", "ranks"):
            string = strings[block_id]
            starts = [*range(1, len(string) + 1, 3), *range(2, len(string) + 1, 3)]
            prefixes = [string[start : start + depth] for start in starts]
            ranked_prefixes += zip(
                prefixes,
                np.frombuffer(ranks, np.min_scalar_type(text.max_rank)),
                strict=True,
            )
    ranked_prefixes.sort()
    assert all(
        a[0] == b[0] or a[1] < b[1]
        for a, b in zip(ranked_prefixes, ranked_prefixes[1:])
    )


@pytest.mark.parametrize("depth", [1, 3, 4, 10, 50])
def test_suffix_order_is_lexicographic_for_single_string(depth):
    rng = random.Random(depth)
    for length in range(1, 130):
        string = rng.choices([1, 2, 256], [20, 1, 1], k=length)
        order = suffix_array.suffix_order(np.array(string, np.uint16), depth).tolist()
        prefixes = [string[start : start + depth] for start in order]
        assert sorted(order) == list(range(length)) and prefixes == sorted(prefixes)


@pytest.mark.parametrize("line", [range(1, 91), [1] * 90], ids=["footer", "rule"])
def test_sort_bounds_group_count_and_size_when_line_repeats_in_every_block(
    spark, monkeypatch, line
):
    monkeypatch.setattr(suffix_array, "RANGE_RECORDS", 2_000)
    n_blocks, n_triples, n_ranges = 300, 18_000, 9
    blocks = pa.table(
        {
            "block": range(n_blocks),
            "symbols": [np.array(line, np.uint16).tobytes()] * n_blocks,
        }
    )
    text = DistributedText([spark.createDataFrame(blocks)], n_blocks * len(line), 256)

    def count_records(items, batches):
        return pa.table(
            {
                "n": [
                    sum(map(len, batches["records"].to_pylist()))
                    // items.dtype.itemsize
                ]
            }
        )

    with Workspace(spark) as workspace:
        (groups_df,) = SuffixSorter(workspace, 10**9).sort(
            text, Triples(text), count_records, "n long"
        )
        group_sizes = [n for (n,) in collect_tuples(groups_df)]
    assert sum(group_sizes) == n_triples
    assert len(group_sizes) < 2 * n_ranges and max(group_sizes) < 4_000


def test_anchors_from_many_slices_are_packed_into_one_shuffle_row_per_task(monkeypatch):
    monkeypatch.setattr(repeat_candidates, "SLICE_BYTES", 7_000)
    n_tasks = 100
    docs_batch = pa.record_batch(
        {"doc_id": range(200), "text": [generate_text(i, 200) for i in range(200)]}
    )
    assert (
        sum(map(len, repeat_candidates._partition_anchors(50, n_tasks, [docs_batch])))
        == n_tasks
    )


def test_matches_brute_force_when_most_documents_share_a_passage(
    spark, many_small_tasks
):
    original = generate_text(1, 200)
    passage = generate_text(2, 10)[:51]
    rows = [(100 - i, replace_random_words(original, 8, i)) for i in range(12)]
    rows += [
        (200 + i, f"{generate_text(i + 10, 5)}{passage}{generate_text(i + 500, 3)}")
        for i in range(300)
    ]
    rows += (
        [(600 + i, "ab" * (900 + i) + "a" * 2_000) for i in range(4)]
        + [(700, rows[0][1])]
        + make_edge_case_rows()
    )
    assert_rows(
        remove_repeated_passages(make_documents_df(spark, rows)),
        "doc_id removed kept",
        brute_force_dedup(rows, 50),
    )


@pytest.mark.parametrize("width", [1, 10])
def test_matches_brute_force_for_custom_widths_on_two_letter_alphabet(
    spark, many_small_tasks, width
):
    rng = random.Random(width)
    rows = [
        (rng.randrange(60), "".join(rng.choices("aé", k=rng.randrange(60))))
        for _ in range(90)
    ]
    deduplicated_df = remove_repeated_passages(make_documents_df(spark, rows), width)
    assert_rows(deduplicated_df, "doc_id removed kept", brute_force_dedup(rows, width))


def test_duplicate_requires_full_width_match_in_single_earlier_document(spark):
    text = "".join(random.Random(3).choices("abcdefgh", k=200))
    rows = [
        (1, text[:100]),
        (2, text[100:]),
        (3, text[51:149]),
        (4, f"#{text[:50]}#"),
        (5, "z" * 300),
    ]
    expected = [
        (doc_id, b"##" if doc_id == 4 else doc_text.encode())
        for doc_id, doc_text in rows
    ]
    assert_rows(
        remove_repeated_passages(make_documents_df(spark, rows)),
        "doc_id kept",
        expected,
    )


def test_matches_brute_force_on_sample_corpus(spark, data_root):
    rows = read_rows(data_root / "sf0.01", "documents", "doc_id", "text")
    assert_rows(
        remove_repeated_passages(make_documents_df(spark, rows)),
        "doc_id removed kept",
        brute_force_dedup(rows, 50),
    )
