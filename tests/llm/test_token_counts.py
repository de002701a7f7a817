import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from rookery.llm import queries
from rookery.llm.token_counts import (
    DEFAULT_TOKENIZER,
    count_tokens,
    single_token_strings,
)
from tests.llm.corpora import (
    assert_rows,
    make_documents_df,
    make_edge_case_rows,
    read_rows,
)


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_counts_match_tokenizers_library_on_edge_cases(spark, library_count):
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        " ",
        "\n",
        "\t",
        " ",
        "\u0085",
        " ",
        "　",
        " ",
        "​",
        "\x1c",
        "\x00",
    ]
    fragments += (
        "the ' 's 'll <|endoftext|> <| < 12 ² é ¡ 漢 я 😀 … . \x7f \U00011f04".split(
            " "
        )
    )
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(25)))) for i in range(4_000)
    ] + make_edge_case_rows()
    expected = [(doc_id, library_count(text)) for doc_id, text in rows]
    assert_rows(
        count_tokens(make_documents_df(spark, rows)), "doc_id n_tokens", expected
    )


def test_job_counts_tokens_in_sample_corpus(spark, data_root, library_count):
    rows = read_rows(data_root / "sf0.001", "documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()), library_count(text), library_count(text) > 512)
        for doc_id, text in rows
    ]
    assert_rows(
        queries.token_counts(spark, str(data_root / "sf0.001")),
        "doc_id n_bytes n_tokens over_limit",
        expected,
    )


def test_single_token_fast_path_excludes_vocabulary_unreachable_by_merges(
    spark, tmp_path
):
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("a", "b"), ("b", "c"), ("a", "bc")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "tiny.json"))
    assert single_token_strings(tokenizer) == vocabulary.keys() - {"abc"}
    assert (
        count_tokens(
            make_documents_df(spark, [(1, "abc")]), str(tmp_path / "tiny.json")
        )
        .first()
        .n_tokens
        == 2
    )


def test_rejects_tokenizer_with_normalizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            make_documents_df(spark, []),
            str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")),
        )
