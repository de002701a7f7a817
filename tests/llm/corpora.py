"""Small synthetic corpora for the tests."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import collect_tuples

_DOCS_SCHEMA = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
_SYLLABLES = "ba ce di fo gu ha je ki lo mu ña pé qui rö su ta ve wi xo zu".split()
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words. Texts from different seeds have almost no overlap."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace `n_edits` randomly chosen words in `text`."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls, blanks, very long text, duplicates, reused and extreme IDs, and unusual characters."""
    shared_text = generate_text(900, 60)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c\n"),
        (9004, "\n".join(generate_text(1000 + line, 50) for line in range(600))),
        (9005, shared_text),
        (9005, shared_text),
        (9005, generate_text(901, 40)),
        (9006, f"{generate_text(902, 20)}\n{shared_text}"),
        (None, shared_text),
        (None, None),
        (-(2**63), f"{shared_text}\n{generate_text(903, 30)}"),
        (2**63 - 1, shared_text.upper()),
        (9007, "😀 İstanbul ǅ   ß\x00x\x1c 漢字" * 9),
        (9008, "a" * 5_000),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) rows."""
    return spark.createDataFrame(to_arrow_table(rows, _DOCS_SCHEMA)).repartition(3)


def to_arrow_table(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def read_rows(data_dir: Path, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(data_dir / f"{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def ascii_lower(text: str) -> str:
    return text.translate(_TO_LOWER)


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", ascii_lower(text or ""))


def assert_rows(df: DataFrame, columns: str, expected: Iterable[tuple]) -> None:
    """Assert that the space-separated `columns` match the expected rows, counting duplicates and ignoring order."""
    assert Counter(map(repr, collect_tuples(df, *columns.split()))) == Counter(
        map(repr, expected)
    )
