import random
from collections import defaultdict

import numpy as np
import pytest

from rookery.llm import line_dedup
from rookery.llm.line_dedup import drop_common_lines
from rookery.llm.perfect_hash import PerfectHash
from tests.llm.corpora import (
    ascii_lower,
    assert_rows,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)


@pytest.fixture(params=["index travels", "probes travel"])
def either_way(request, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 100)
    if request.param == "probes travel":
        monkeypatch.setattr(line_dedup, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(line_dedup, "PROBES_PER_TASK", 50)


def brute_force(rows, min_documents):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 40:
                doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_ids = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(ids) >= min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained = [
            line
            for line in lines
            if doc_id is None or canonical_ids.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(retained), len(lines), len(lines) - len(
            retained
        )


@pytest.mark.parametrize("n_keys", [0, 1, 2, 64, 50_000])
def test_hash_function_is_minimal_perfect_and_compact(n_keys):
    high, low = np.random.default_rng(n_keys).integers(
        2**64, size=(2, n_keys), dtype=np.uint64
    )
    perfect_hash = PerfectHash.build(high, low)
    assert sorted(perfect_hash.slots(high, low)) == list(range(n_keys))
    assert 8 * perfect_hash.bits.nbytes <= 3.5 * n_keys + 512


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones(2, np.uint64), np.ones(2, np.uint64))


def test_drop_common_lines_matches_brute_force(spark, either_way):
    rng = random.Random(1)
    line_pool = [generate_text(seed, rng.randint(4, 12)) for seed in range(60)]
    formatters = [str, str.upper, lambda line: f" \t{line}\r"]
    rows = [
        (
            i,
            "\n".join(
                rng.choice(formatters)(line) for line in rng.choices(line_pool, k=4)
            ),
        )
        for i in range(80)
    ]
    rows += make_edge_case_rows()
    deduplicated = drop_common_lines(make_documents_df(spark, rows), min_documents=3)
    assert_rows(deduplicated, "doc_id text n_lines n_dropped", brute_force(rows, 3))


def test_thresholds_are_inclusive_and_count_code_points_and_distinct_documents(
    spark, either_way
):
    long_line = "é" * 40
    short_line = "é" * 39
    rare_line = "b" * 40
    rows = [
        (i, f"{long_line}\n{short_line}\n{long_line}" + f"\n{rare_line}" * 2 * (i < 4))
        for i in range(5)
    ]
    expected = [(i, f"{short_line}\n{rare_line}\n{rare_line}", 2) for i in range(4)] + [
        (4, rows[4][1], 0)
    ]
    assert_rows(
        drop_common_lines(make_documents_df(spark, rows)),
        "doc_id text n_dropped",
        expected,
    )
