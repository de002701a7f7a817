"""All addresses, numbers and credentials in these tests are synthetic."""

import hashlib
import random
import re

from rookery.llm import queries
from rookery.llm.personal_data import find_personal_data
from tests.llm.corpora import (
    assert_rows,
    make_documents_df,
    make_edge_case_rows,
    read_rows,
)
from tests.support import collect_tuples


def extract_digits(match):
    return [int(digit) for digit in re.sub("[^0-9]", "", match)]


def is_card(match):
    checksum = sum(
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(extract_digits(match)[::-1])
    )
    return 14 <= len(extract_digits(match)) <= 19 and checksum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def brute_force(text):
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(spark, texts):
    spans_by_doc = dict(
        collect_tuples(
            find_personal_data(make_documents_df(spark, enumerate(texts))),
            "doc_id",
            "spans",
        )
    )
    return [
        [tuple(span.values()) for span in spans_by_doc[i]] for i in range(len(texts))
    ]


def test_basic_pii_types_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = "a@b.c _ @ . - + ( ) 0 1 00 25 255 256 0255 1.2.3 .4 +49 555-0100 4111111111111111 😀 é x".split()
    fragments += [" ", " ", "\n", " order "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3_000)]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "999.1.2.3.4", "000.0.00.0255"] + [
        text for _, text in make_edge_case_rows()
    ]
    for text, spans in zip(texts, collect_spans(spark, texts), strict=True):
        assert [
            span[:3] for span in spans if span[0] in REFERENCE_RULES
        ] == brute_force(text), text


def test_ibans_and_cards_require_valid_checksums(spark):
    texts = [
        "GB82 WEST 1234 5698 7654 32",
        "DE89370400440532013000",
        "DE88370400440532013000",
    ]
    texts += ["4111-1111-1111-1111", "4111-1111-1111-1112"]
    pii_types = [[span[0] for span in spans] for spans in collect_spans(spark, texts)]
    assert pii_types == [["iban"], ["iban"], [], ["card"], []]


def test_context_keywords_adjust_score(spark):
    distant_context = "server" + " x" * 30
    spans_by_doc = collect_spans(
        spark,
        [
            "10.0.0.1",
            "Server 10.0.0.1",
            "version 10.0.0.1",
            f"{distant_context} 10.0.0.1",
            "observer 10.0.0.1",
        ],
    )
    assert [spans[0][3] for spans in spans_by_doc] == [0.65, 1.0, 0.55, 0.65, 0.65]


def test_low_confidence_patterns_require_context_keywords(spark):
    values_by_keyword = {
        "ssn": "123-45-6789",
        "call": "(202) 555-0143",
        "api_key =": "0123456789abcdef0123456789abcdef",
    }
    spans_by_doc = collect_spans(
        spark,
        [
            *values_by_keyword.values(),
            *(f"{keyword} {value}" for keyword, value in values_by_keyword.items()),
        ],
    )
    assert [[span[0] for span in spans] for spans in spans_by_doc] == [
        [],
        [],
        [],
        ["ssn"],
        ["local_phone"],
        ["secret"],
    ]


def test_adversarial_input_avoids_stack_overflow_and_quadratic_time(spark):
    texts = [
        "a" * 500_000 + " @",
        "1" * 500_000,
        "1 " * 200_000,
        "a@" + "b." * 200_000 + "c",
        "a@b.c " * 50_000,
    ]
    spans_by_doc = collect_spans(spark, texts)
    assert list(map(len, spans_by_doc)) == [0, 0, 0, 1, 50_000] and spans_by_doc[-1][
        -1
    ][1:3] == (299_994, 299_999)


def test_job_summarises_sample_corpus_without_python_udfs_or_shuffle(spark, data_root):
    def build_expected_row(doc_id, text):
        spans = brute_force(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == pii_type for span in spans) for pii_type in REFERENCE_RULES
        )
        return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()

    result_df = queries.personal_data(spark, str(data_root / "sf0.01"))
    expected = [
        build_expected_row(*row)
        for row in read_rows(data_root / "sf0.01", "documents", "doc_id", "text")
    ]
    assert_rows(result_df, "doc_id n_email n_ip n_card n_phone base_sha256", expected)
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
