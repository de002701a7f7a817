import itertools

import numpy as np
import pytest

from rookery.llm import line_crf, queries
from rookery.llm.quality import fit_quality_model, score_quality
from rookery.llm.tables import read_table
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
)
from tests.support import collect_tuples

OFFSETS = np.array([0, 1, 3, 9])


@pytest.fixture
def chains():
    rng = np.random.default_rng(0)
    return (
        rng.normal(size=5),
        rng.normal(size=(9, 3)),
        rng.integers(2, size=9).astype(float),
    )


def test_marginals_and_likelihood_match_brute_force(chains):
    weights, features, labels = chains
    marginals, loss = [], 0
    for start, end in itertools.pairwise(OFFSETS):
        paths = np.array(list(itertools.product([0, 1], repeat=end - start)))
        pair_sums = paths[:, 1:] + paths[:, :-1]
        transition_scores = (pair_sums == 0).sum(axis=1) * weights[-2] + (
            pair_sums == 2
        ).sum(axis=1) * weights[-1]
        potentials = np.exp(
            paths @ features[start:end] @ weights[:-2] + transition_scores
        )
        marginals += list(potentials @ paths / potentials.sum())
        loss -= np.log(
            potentials[(paths == labels[start:end]).all(axis=1)][0] / potentials.sum()
        )
    assert line_crf.good_marginals(weights, features, OFFSETS) == pytest.approx(
        marginals
    )
    assert line_crf.negative_log_likelihood(weights, features, labels, OFFSETS)[
        0
    ] == pytest.approx(loss)


def test_gradient_matches_finite_differences(chains):
    weights, features, labels = chains
    loss, gradient = line_crf.negative_log_likelihood(
        weights, features, labels, OFFSETS
    )
    perturbed_weights = weights + 1e-7 * np.eye(5)
    perturbed_losses = [
        line_crf.negative_log_likelihood(w, features, labels, OFFSETS)[0]
        for w in perturbed_weights
    ]
    assert gradient == pytest.approx(
        (np.array(perturbed_losses) - loss) / 1e-7, abs=1e-5
    )


def test_marginals_stay_finite_on_long_chain_with_extreme_features():
    features = np.random.default_rng(0).choice([-1e4, 1e4], size=(100_000, 1))
    marginals = line_crf.good_marginals(
        np.array([1.0, 8, 8]), features, np.array([0, 100_000])
    )
    assert (marginals == (features[:, 0] > 0)).all()


def test_held_out_accuracy_on_both_classes(spark, data_root):
    labels = dict(read_rows(data_root / "sf0.1", "labels", "doc_id", "quality"))
    scored_df = queries.quality_scores(spark, str(data_root / "sf0.1")).filter(
        "held_out"
    )
    predictions = collect_tuples(scored_df, "doc_id", "predicted")
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for doc_id, predicted in predictions
                    if labels.get(doc_id) == label
                ]
            )
            > 0.97
        )


def test_detects_corrupted_line_and_weights_score_by_line_length(spark, data_root):
    docs_df, labels_df = (
        read_table(spark, str(data_root / "sf0.01"), name)
        for name in ("documents", "labels")
    )
    clean_text = (
        docs_df.join(labels_df, "doc_id")
        .filter("quality = 1 AND n_chars > 3000")
        .orderBy("doc_id")
        .first()
        .text
    )
    line = max(clean_text.split("\n"), key=len)
    # The middle line is corrupted on purpose.
    lines = [line, line, "### ".join(line.split()), line, line]
    scored_row = score_quality(
        make_documents_df(spark, [(1, "\n".join(lines))]),
        fit_quality_model(docs_df, labels_df),
    ).first()
    assert (
        scored_row.line_scores[2]
        < 0.5
        < min(scored_row.line_scores[0], scored_row.line_scores[-1])
    )
    weighted_mean = np.average(
        scored_row.line_scores, weights=[len(line.encode()) + 1 for line in lines]
    )
    assert scored_row.score == pytest.approx(weighted_mean, abs=1e-6)


def test_training_ignores_null_conflicting_and_unmatched_labels(spark):
    labels_df = spark.createDataFrame(
        [(1, None), (2, 0), (2, 1), (3, 7), (4, 0), (None, 0)],
        "doc_id long, quality int",
    )
    docs_df = make_documents_df(
        spark, [(i, generate_text(i, 30)) for i in (1, 2, 3)] + make_edge_case_rows()
    )
    scores = collect_tuples(
        score_quality(docs_df, fit_quality_model(docs_df, labels_df)), "score"
    )
    assert [score for (score,) in scores] == pytest.approx(
        [0.8808] * len(scores), abs=1e-4
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = make_documents_df(
        spark,
        [
            (i, generate_text(i, 30).upper() if i % 2 else generate_text(i, 30))
            for i in range(40)
        ]
        + make_edge_case_rows(),
    )
    labels_df = docs_df.selectExpr("doc_id", "int(doc_id % 2 = 0) AS quality")
    sampled_model = fit_quality_model(
        docs_df, labels_df, max_documents=30, max_lines=20
    )
    assert (
        sampled_model
        == fit_quality_model(
            docs_df.repartition(5), labels_df, max_documents=30, max_lines=20
        )
    ).all()
    assert (sampled_model != fit_quality_model(docs_df, labels_df)).any()
