"""Build a training mix from a raw corpus in five stages.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the corpus directory containing the labels and
benchmark tables. It processes the full output of the previous stage and returns the `documents` columns;
other input columns are dropped. Null or empty text, null ids and duplicate rows are handled as documented
by each operator. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm.decontamination import find_benchmark_items
from rookery.llm.line_dedup import drop_common_lines
from rookery.llm.mixing import mix_to_targets
from rookery.llm.near_dedup import drop_near_duplicates
from rookery.llm.quality import fit_quality_model, score_quality
from rookery.llm.queries import MIN_QUALITY, MIX_TARGETS
from rookery.llm.tables import COLUMNS, read_table
from rookery.llm.topics import with_topics
from rookery.scratch import Workspace, stage
from rookery.session import build_session

DOCUMENT = COLUMNS["documents"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents scoring below `MIN_QUALITY`. If there are no labels, all documents are kept."""
    weights = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return (
        score_quality(docs, weights)
        .filter(F.col("score") >= MIN_QUALITY)
        .select(DOCUMENT)
    )


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines from each document. All documents are kept, even if their text becomes empty."""
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return drop_common_lines(docs).withColumn("n_chars", n_chars).select(DOCUMENT)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs.select(DOCUMENT))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that contain a benchmark item."""
    flagged_docs = find_benchmark_items(docs, read_table(spark, sf_dir, "benchmark"))
    return flagged_docs.filter(~F.col("contaminated")).select(DOCUMENT)


def sample_training_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the corpus by word count, balanced by source, language and topic.

    Adds the `topic`, `n_words` and `probability` columns.
    """
    mixed_docs = mix_to_targets(
        with_topics(docs.select(DOCUMENT)), MIX_TARGETS, tokens="n_words"
    )
    return mixed_docs.filter("selected").drop("selected")


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", remove_common_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", remove_contaminated),
    ("mixing", sample_training_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each result is written to the shared directory and read back."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage_fn) = STAGES
    with Workspace(spark) as workspace:
        for _, stage_fn in upstream_stages:
            previous_docs, docs = docs, workspace.stage(stage_fn(spark, docs, sf_dir))
            workspace.discard(previous_docs)
        return stage(final_stage_fn(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the training mix")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.corpus).write.parquet(
        arguments.output
    )
