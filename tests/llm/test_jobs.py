"""Tests for the built-in jobs, the pipeline, and the contracts shared by all operators."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rookery.llm import line_dedup, queries
from rookery.llm.cross_checks import load_cross_check_sql
from rookery.llm.decontamination import find_benchmark_items
from rookery.llm.mixing import Tempered, mix_to_targets
from rookery.llm.near_dedup import drop_near_duplicates
from rookery.llm.personal_data import find_personal_data
from rookery.llm.quality import fit_quality_model, score_quality
from rookery.llm.substring_dedup import remove_repeated_passages
from rookery.llm.suffix_tree import fit_suffix_tree
from rookery.llm.tables import COLUMNS, read_table
from rookery.llm.token_counts import count_tokens
from rookery.llm.topics import with_topics
from rookery.llm.tree_scoring import score_texts
from rookery.scratch import stage
from tests.llm.corpora import (
    to_arrow_table,
    make_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_tuples

SCHEMAS = {
    "documents": pa.schema(
        zip(
            COLUMNS["documents"],
            [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()],
        )
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}
PER_DOCUMENT_JOBS = [
    queries.line_dedup,
    queries.substring_dedup,
    queries.personal_data,
    queries.source_mix,
    queries.quality_scores,
    queries.near_dedup,
    queries.token_counts,
    queries.decontamination,
    queries.language_model_scores,
]
CONFLICTING_COLUMNS = (
    "new_fields FINDING text_hash cell chance salt key row line digest node label count tokens language dotted.name "
    "n_lines n_dropped kept removed spans score line_scores n_tokens matches contaminated topic probability selected"
).split()
OPERATORS = {
    "n_lines n_dropped": line_dedup.drop_common_lines,
    "kept removed": remove_repeated_passages,
    "spans": find_personal_data,
    "topic probability selected": lambda docs: mix_to_targets(
        with_topics(docs), {"topic": Tempered(1)}, 1, "n_words"
    ),
    "score line_scores": lambda docs: score_quality(
        docs, fit_quality_model(docs, docs.selectExpr("*", "1 quality"))
    ),
    "": drop_near_duplicates,
    "n_tokens": count_tokens,
    "matches contaminated": lambda docs: find_benchmark_items(
        docs, docs.withColumnRenamed("doc_id", "item_id")
    ),
}


def write_input_tables(data_dir, texts, labels=(), benchmark=()):
    rows = [
        (
            doc_id,
            text,
            "en" if n % 2 else None,
            "web" if n % 3 else None,
            len(text) if text else None,
        )
        for n, (doc_id, text) in enumerate(texts)
    ]
    for name, table_rows in {
        "documents": rows,
        "labels": labels,
        "benchmark": benchmark,
    }.items():
        pq.write_table(
            to_arrow_table(table_rows, SCHEMAS[name]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def with_conflicting_columns(docs):
    return docs.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


@pytest.mark.parametrize("job", [queries.line_dedup, queries.near_dedup])
def test_job_matches_cross_check_sql(spark, data_root, job):
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(data_root / "sf0.01" / "documents.parquet")
        ).create_view("documents")
        expected = connection.sql(load_cross_check_sql(job.__name__))
        result = job(spark, str(data_root / "sf0.01"))
        assert result.columns == expected.columns
        assert_same_rows(collect_tuples(result), expected.fetchall())


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
@pytest.mark.parametrize("job", PER_DOCUMENT_JOBS)
def test_job_returns_one_row_per_input_row(spark, tmp_path, job, rows):
    data_dir = write_input_tables(
        tmp_path, rows, [(doc_id, 1) for doc_id, _ in rows], rows[:3]
    )
    actual_ids = [
        doc_id for (doc_id,) in collect_tuples(job(spark, data_dir), "doc_id")
    ]
    assert sorted(actual_ids, key=str) == sorted(
        (doc_id for doc_id, _ in rows), key=str
    )


@pytest.mark.parametrize("results", OPERATORS)
def test_operator_overwrites_only_its_output_columns(spark, results):
    docs = with_conflicting_columns(
        make_documents_df(spark, [(1, generate_text(1, 30))]).withColumn(
            "lang", F.lit("en")
        )
    )
    result = OPERATORS[results](docs)
    row = result.first()
    assert len(set(result.columns)) == len(result.columns)
    assert {name for name in CONFLICTING_COLUMNS if row[name] != "mine"} == set(
        results.split()
    )


def test_language_model_scores_ignore_other_columns(spark):
    docs = with_conflicting_columns(make_documents_df(spark, [(1, "a b")]))
    assert collect_tuples(
        score_texts(docs, fit_suffix_tree(docs)), "doc_id", "n_tokens"
    ) == [(1, 3)]


def test_each_stage_removes_only_its_injected_defects(spark, tmp_path):
    footer = generate_text(500, 12)
    item = generate_text(501, 25)
    texts = {
        i: f"{generate_text(i, 80)}\n{generate_text(100 + i, 40)}" for i in range(100)
    }
    # Deliberately corrupt ten texts, half of which are labelled.
    texts |= {i: texts[i].upper().replace(" ", "!! ") for i in range(10)}
    texts |= {i: f"{texts[i]}\n{footer}" for i in range(10, 16)}
    texts |= {
        21: texts[20],
        22: replace_random_words(texts[20], 1, 0),
        30: f"{texts[30]} {item}",
    }
    data_dir = write_input_tables(
        tmp_path,
        texts.items(),
        [(i, int(i >= 10)) for i in range(0, 100, 2)],
        [(1, item)],
    )

    docs = read_table(spark, data_dir, "documents")
    outputs = {}
    for name, run_stage in corpus_pipeline.STAGES:
        docs = stage(run_stage(spark, with_conflicting_columns(docs), data_dir))
        assert (
            name == "mixing"
            or docs.dtypes == read_table(spark, data_dir, "documents").dtypes
        )
        assert docs.filter(F.col("n_chars") != F.length("text")).isEmpty()
        outputs[name] = dict(collect_tuples(docs, "doc_id", "text"))
    assert texts.keys() - outputs["quality"].keys() == set(range(10))
    assert {
        i for i, text in outputs["quality"].items() if text != outputs["line_dedup"][i]
    } == set(range(10, 15))
    assert outputs["line_dedup"].keys() - outputs["near_dedup"].keys() == {21, 22}
    assert outputs["near_dedup"].keys() - outputs["decontamination"].keys() == {30}
    assert (
        outputs["mixing"].items() <= outputs["decontamination"].items()
        and 25 < len(outputs["mixing"]) < 60
    )
    assert (
        dict(collect_tuples(corpus_pipeline.run(spark, data_dir), "doc_id", "text"))
        == outputs["mixing"]
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_pipeline_handles_edge_case_and_empty_tables(spark, tmp_path, rows):
    output_rows = collect_tuples(
        corpus_pipeline.run(spark, write_input_tables(tmp_path, rows)), "doc_id", "text"
    )
    assert set(output_rows) <= set(rows) and len(set(output_rows)) == len(output_rows)
