"""Predefined jobs. Each runs one operator with production parameters on the tables in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm.decontamination import find_benchmark_items
from rookery.llm.line_dedup import drop_common_lines
from rookery.llm.mixing import Tempered, mix_to_targets
from rookery.llm.near_dedup import near_duplicate_groups
from rookery.llm.personal_data import find_personal_data
from rookery.llm.prefix_forest import build_forest, nearest_neighbours
from rookery.llm.quality import fit_quality_model, score_quality
from rookery.llm.substring_dedup import remove_repeated_passages
from rookery.llm.suffix_tree import fit_suffix_tree
from rookery.llm.tables import read_table
from rookery.llm.token_counts import count_tokens
from rookery.llm.topics import with_topics
from rookery.llm.tree_scoring import score_texts

MIN_QUALITY = 0.7
TOKEN_LIMIT = 512
QUERY_STRIDE = 100
BASE_KINDS = ("email", "ip", "card", "phone")

# This temperature upweights small sources, languages and topics, but rarely beyond their available data.
MIX_TARGETS = dict.fromkeys(("source", "lang", "topic"), Tempered(0.7))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line count, number of common lines dropped, and a hash of the remaining text."""
    cleaned = drop_common_lines(_read_texts(spark, data_dir))
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(_text_or_empty(), 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, counts of bytes and spans duplicating earlier documents, and a hash of the rest."""
    n_bytes = F.octet_length(_text_or_empty()).cast("long")
    return remove_repeated_passages(_read_texts(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 10 approximate nearest neighbours for every 100th vector, with the Euclidean distance as `score`."""
    vectors = read_table(spark, data_dir, "embeddings")
    neighbours = nearest_neighbours(
        build_forest(vectors), vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    )
    return neighbours.withColumnRenamed("distance", "score").orderBy("query_id", "rank")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts and span hash for `BASE_KINDS`, plus its spans of all kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return find_personal_data(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's stratum, sampling probability and selection flag for a balanced sample of half of all words."""
    docs = with_topics(read_table(spark, data_dir, "documents")).select(
        "doc_id", *MIX_TARGETS, "n_words"
    )
    return mix_to_targets(docs, MIX_TARGETS, tokens="n_words")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label. A quarter of the labels is held out for evaluation."""
    docs = _read_texts(spark, data_dir)
    held_out = _is_held_out(4)
    weights = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return score_quality(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distinct shingle count, near-duplicate group, and whether it is the group's representative."""
    return near_duplicate_groups(_read_texts(spark, data_dir)).drop("text_hash")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a context window of `TOKEN_LIMIT`."""
    n_bytes = F.octet_length(_text_or_empty()).cast("long").alias("n_bytes")
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return count_tokens(_read_texts(spark, data_dir)).select(
        "doc_id", n_bytes, "n_tokens", over_limit
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items, and minimum edit distance."""
    return find_benchmark_items(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("long").alias("n_items"),
        F.concat_ws(",", F.col("matches")["item_id"].cast("array<string>")).alias(
            "item_ids"
        ),
        F.array_min(F.col("matches")["distance"]).alias("min_distance"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's unigram and suffix tree log10 probabilities. A seventh of the documents is held out."""
    docs = _read_texts(spark, data_dir)
    held_out = _is_held_out(7)
    tree = fit_suffix_tree(docs.filter(~held_out))
    train_tokens = F.lit(tree.n_tokens).cast("long").alias("train_tokens")
    columns = (
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
    return score_texts(docs, tree).select(*columns)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def _is_held_out(n_folds: int) -> Column:
    """Check whether a document is in the third of `n_folds` folds. Documents with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(2)
