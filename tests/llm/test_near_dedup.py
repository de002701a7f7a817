import itertools

import numpy as np
import pyarrow as pa
import pytest

from rookery.llm import near_dedup
from rookery.llm.minhash import (
    HASHES_PER_BATCH,
    Similarity,
    shingle_sets,
    compute_signatures,
    prune_candidate_pairs,
)
from rookery.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from rookery.operators import keys
from tests.llm.corpora import (
    assert_rows,
    make_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    tokenize,
)

RESULT_COLUMNS = "doc_id n_shingles component_id kept"


def brute_force(rows):
    token_lists = [tokenize(text) for _, text in rows]
    shingles = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}
        for tokens in token_lists
    ]
    components = [{i} for i in range(len(rows))]
    for a, b in itertools.combinations(
        (i for i, (doc_id, _) in enumerate(rows) if doc_id is not None and shingles[i]),
        2,
    ):
        if 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b]):
            merged = components[a] | components[b]
            for i in merged:
                components[i] = merged
    for (doc_id, _), doc_shingles, component in zip(
        rows, shingles, components, strict=True
    ):
        component_id = min(rows[i][0] for i in component)
        yield doc_id, len(doc_shingles), component_id, component_id == doc_id


def make_sequential_text(start: int, n_shingles: int) -> str:
    return " ".join(map(str, range(start, start + n_shingles + 4)))


def test_pruning_thresholds_are_where_posterior_crosses_false_negative_probability():
    grid = np.linspace(0, 1, 400_001)
    for batch, min_matches in enumerate(Similarity().least_matches(), start=1):
        densities = (
            grid**m * (1 - grid) ** (batch * HASHES_PER_BATCH - m)
            for m in (min_matches - 1, min_matches)
        )
        posterior_below, posterior_at = (
            density[grid >= 0.75].sum() / density.sum() for density in densities
        )
        assert posterior_below < 1e-6 <= posterior_at


@pytest.mark.parametrize(
    ("shift", "jaccard", "n_surviving"), [(10, 0.75, 1_000), (42, 0.25, 0)]
)
def test_signatures_estimate_similarity_and_only_dissimilar_pairs_are_pruned(
    shift, jaccard, n_surviving
):
    texts = pa.array(
        [
            make_sequential_text(1_000 * pair + offset, 70)
            for pair in range(1_000)
            for offset in (0, shift)
        ]
    )
    signatures = compute_signatures(*shingle_sets(texts, 5), Similarity().n_hashes)
    left = np.arange(0, 2_000, 2)
    estimates = (signatures[left] == signatures[left + 1]).mean(axis=1)
    assert estimates.mean() == pytest.approx(jaccard, abs=0.005)
    assert estimates.var() == pytest.approx(
        jaccard * (1 - jaccard) / signatures.shape[1], rel=0.2
    )
    assert (
        len(
            prune_candidate_pairs(
                signatures, left, left + 1, Similarity().least_matches()
            )[0]
        )
        == n_surviving
    )


def test_threshold_is_exact_and_grouping_is_transitive(spark):
    rows = [(40 - i, make_sequential_text(10 * i, 70)) for i in range(30)]
    rows += [
        (50, make_sequential_text(5_000, 300)),
        (51, make_sequential_text(5_000, 224)),
        (52, "A b"),
        (53, " a\tB "),
        (54, "a b c"),
    ]
    rows += make_edge_case_rows()
    expected = list(brute_force(rows))
    assert [row[2] for row in expected[:35]] == [11] * 30 + [50, 51, 52, 52, 54]
    assert_rows(
        near_duplicate_groups(make_documents_df(spark, rows)), RESULT_COLUMNS, expected
    )


def test_salting_and_tiling_skewed_buckets_preserves_components(
    spark, monkeypatch, set_conf
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(keys, "ROWS_PER_SALT", 10)
    monkeypatch.setattr(near_dedup, "CHUNK_NODES", 8)
    monkeypatch.setattr(near_dedup, "PAIRS_AT_ONCE", 2_000)
    original = generate_text(1, 150)
    passage = generate_text(2, 60)
    texts = [replace_random_words(original, 1 + seed % 7, seed) for seed in range(150)]
    texts += [replace_random_words(texts[6], 1, seed) for seed in range(200, 240)]
    texts += [
        f"{passage} {generate_text(seed // 2, 25)} {seed}" for seed in range(300, 360)
    ]
    texts += [f"{passage} {generate_text(seed, seed % 40)}" for seed in range(400, 460)]
    rows = [(i * 37 % 1_009, text) for i, text in enumerate(texts)]
    assert_rows(
        near_duplicate_groups(make_documents_df(spark, rows)),
        RESULT_COLUMNS,
        brute_force(rows),
    )


def test_keeps_one_row_per_near_duplicate_group(spark):
    text = generate_text(1, 100)
    rows = [
        (3, text),
        (2, replace_random_words(text, 1, 0)),
        (2, replace_random_words(text, 1, 0)),
        (None, text),
        (5, None),
        (6, ""),
    ]
    deduplicated = drop_near_duplicates(
        make_documents_df(spark, rows).selectExpr("*", "1 AS key", "map(1, 2) AS row")
    )
    assert_rows(deduplicated, "doc_id key", [(2, 1), (None, 1), (5, 1), (6, 1)])
