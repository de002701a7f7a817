import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rookery.llm import mixing, queries
from rookery.llm.mixing import Tempered, mix_to_targets
from rookery.llm.topics import with_topics
from tests.llm.corpora import assert_rows, make_documents_df, generate_text
from tests.support import records, collect_tuples

DOCS_SCHEMA = "doc_id long, source string, lang string, topic int, n_tokens long"


def sum_tokens_by(rows, dimension, weight_column):
    totals = Counter()
    for row in rows:
        totals[row[dimension]] += row["n_tokens"] * row[weight_column]
    return totals


def test_meets_all_marginal_targets_simultaneously(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", None], [6, 2, 2])[0]
        lang = rng.choices(["en", "de"], [4, 1] if source == "web" else [1, 1])[0]
        rows.append((doc_id, source, lang, rng.randrange(3), rng.randint(1, 200)))
    targets = {
        "source": {"web": 2, "books": 1, None: 1},
        "lang": Tempered(0),
        "topic": {0: 5, 1: 3, 2: 2},
    }
    mixed = records(
        mix_to_targets(
            spark.createDataFrame(rows, DOCS_SCHEMA), targets, token_share=0.4
        )
    )

    token_budget = 0.4 * sum(row[-1] for row in rows)
    for dimension, weights in (targets | {"lang": {"en": 1, "de": 1}}).items():
        expected = {
            value: token_budget * weight / sum(weights.values())
            for value, weight in weights.items()
        }
        assert dict(sum_tokens_by(mixed, dimension, "probability")) == pytest.approx(
            expected, rel=1e-5
        )
        assert dict(sum_tokens_by(mixed, dimension, "selected")) == pytest.approx(
            expected, rel=0.08
        )


def test_job_meets_targets_on_sample_corpus(spark, data_root):
    mixed = queries.source_mix(spark, str(data_root / "sf0.1")).toPandas()
    for dimension, target in queries.MIX_TARGETS.items():
        weights = mixed.groupby(dimension).n_words.sum() ** target.exponent
        actual = (mixed.n_words * mixed.probability).groupby(mixed[dimension]).sum()
        assert list(actual) == pytest.approx(
            list(weights / weights.sum() * mixed.n_words.sum() / 2), rel=1e-4
        )


def test_distributed_raking_matches_in_memory_probabilities(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SWEEPS", 3)
    cells = [
        ("a", "en", 90),
        ("a", "de", 10),
        ("b", "en", 20),
        ("b", None, 5),
        ("c", "de", 7),
    ]
    docs = spark.createDataFrame(
        [(i, source, lang, 0, n) for i, (source, lang, n) in enumerate(cells)],
        DOCS_SCHEMA,
    )
    targets = {"source": {"a": 1, "b": 1}, "lang": Tempered(0.5)}
    in_memory = dict(
        collect_tuples(mix_to_targets(docs, targets), "doc_id", "probability")
    )
    monkeypatch.setattr(mixing, "LOCAL_CELLS", 0)
    assert dict(
        collect_tuples(mix_to_targets(docs, targets), "doc_id", "probability")
    ) == pytest.approx(in_memory)


def test_fully_samples_undersized_source_and_excludes_omitted_or_empty_sources(
    spark, caplog
):
    token_counts = {
        "big": 980,
        "scarce": 10,
        "omitted": 10,
        "empty": None,
        "negative": -5,
    }
    docs = spark.createDataFrame(
        [(None, source, "en", 0, n) for source, n in token_counts.items()], DOCS_SCHEMA
    )
    mixed = mix_to_targets(docs, {"source": {"big": 49, "scarce": 51, "empty": 9}})
    assert dict(collect_tuples(mixed, "source", "probability")) == pytest.approx(
        {"big": 0.25, "scarce": 1, "omitted": 0, "empty": 0, "negative": 0}
    )
    assert "misses its targets for source" in caplog.text


def test_topics_match_subject_regardless_of_language_and_partitioning(spark):
    def make_text(doc_id):
        word_pool = (
            generate_text(doc_id % 2, 40).split() * 3
            + generate_text(10 + doc_id // 2 % 2, 30).split()
        )
        return " ".join(random.Random(doc_id).choices(word_pool, k=200))

    docs = make_documents_df(spark, [(i, make_text(i)) for i in range(200)]).withColumn(
        "lang", (F.col("doc_id") % 2).cast("string")
    )
    rows = collect_tuples(with_topics(docs, n_topics=2), "doc_id", "topic", "n_words")
    assert (
        len({(doc_id // 2 % 2, topic) for doc_id, topic, _ in rows})
        == len({topic for _, topic, _ in rows})
        == 2
    )
    assert_rows(
        with_topics(docs.repartition(7), n_topics=2), "doc_id topic n_words", rows
    )
