"""Compare column functions against pure-Python reference implementations on generated input."""

import re
from fractions import Fraction
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rookery.frames import create_literal_df
from rookery.functions import pgn, times
from rookery.functions.json_fields import parse_object
from rookery.functions.numbers import floor_to_multiple, round_half_even
from rookery.schemas import BIGINT, DOUBLE, INT, TEXT, build_schema
from tests.support import to_epoch_seconds, instant, collect_tuples

# Fragments used to generate deliberately malformed PGN strings.
PGN_FRAGMENTS = [
    *"[]{}. \n\t\x0b\xa0_é½٣",
    "1",
    "23",
    "e4",
    "Nf3",
    "...",
    "[%clk 0:01:05]",
    "[%clk 12:00:59.987]",
    "[%clk 0:",
]
fuzzed_pgn_batches = st.lists(
    st.lists(st.sampled_from(PGN_FRAGMENTS), max_size=40).map("".join),
    min_size=100,
    max_size=100,
)
fuzz_settings = settings(max_examples=6, deadline=None, database=None, derandomize=True)


def evaluate_expression(spark, expression, values, data_type=TEXT) -> list:
    """Load `values` into column `x` and return the result of `expression` for each row."""
    df = create_literal_df(
        spark, [(value,) for value in values], build_schema(x=data_type)
    )
    return [
        result for (result,) in collect_tuples(df.select(expression.alias("result")))
    ]


@fuzz_settings
@given(texts=fuzzed_pgn_batches)
def test_move_count_counts_move_numbers_outside_tags(spark, texts):
    def count_moves(text):
        tokens = re.findall(r"(\w+)(\.?)", "".join(re.split(r"\[[^]]*]\s*", text)))
        return sum(token.isdecimal() and dot == "." for token, dot in tokens)

    assert evaluate_expression(spark, pgn.move_count(F.col("x")), texts) == [
        count_moves(text) for text in texts
    ]


@fuzz_settings
@given(texts=fuzzed_pgn_batches)
def test_opening_moves_are_first_tokens_starting_with_a_letter(spark, texts):
    def extract_opening_moves(text):
        movetext = re.sub(r"(?s)\[.*?]", " ", re.sub(r"(?s)\{.*?}", " ", text))
        return [
            token.decode() for token in movetext.encode().split() if token[:1].isalpha()
        ][:3]

    assert evaluate_expression(spark, pgn.opening_moves(F.col("x"), 3), texts) == [
        extract_opening_moves(text) for text in texts
    ]


@fuzz_settings
@given(texts=fuzzed_pgn_batches)
def test_black_has_every_second_clock_mark(spark, texts):
    def parse_black_clock_tenths(text):
        clock_marks = re.findall(
            r"\[%clk (\d+):(\d\d):(\d\d(?:\.\d+)?)]", text, re.ASCII
        )[1::2]
        return [
            int((int(h) * 3600 + int(m) * 60 + Fraction(s)) * 10)
            for h, m, s in clock_marks
        ]

    black_clock_tenths = F.transform(
        pgn.player_clock_marks(F.col("x"), F.lit("black")), pgn.clock_tenths
    )
    assert evaluate_expression(spark, black_clock_tenths, texts) == [
        parse_black_clock_tenths(text) for text in texts
    ]


def test_parses_moves_after_very_long_comment(spark):
    text = "1. e4 {" + "waffle " * 100_000 + "} " + "1-0 " * 50_000 + "e5 2. Nf3"
    assert evaluate_expression(
        spark, pgn.opening_moves(F.col("x"), 6), [text, None]
    ) == [["e4", "e5", "Nf3"], None]
    assert evaluate_expression(spark, pgn.move_count(F.col("x")), [text, None]) == [
        2,
        0,
    ]


@pytest.mark.parametrize("places, scale", [(3, 1), (1, 100)])
def test_round_half_even_matches_python_round(spark, places, scale):
    values = [
        scale * wins / games
        for games in (*range(1, 161), 2_000, 4_000)
        for wins in range(games + 1)
    ]
    rounded = evaluate_expression(
        spark, round_half_even(F.col("x"), places), values, DOUBLE
    )
    assert rounded == [round(value, places) for value in values]


def test_floor_to_multiple_rounds_toward_negative_infinity(spark):
    assert evaluate_expression(
        spark, floor_to_multiple(F.col("x"), 100), [-101, -100, -1, 0, 99, 100], INT
    ) == [-200, -100, -100, 0, 0, 100]


def test_calendar_fields_use_utc_regardless_of_session_timezone(spark):
    # 02:30 on 10 March 2024 does not exist in the test session's time zone (DST gap).
    seconds = [
        0,
        -1,
        86_399,
        to_epoch_seconds("2024-03-10T02:30"),
        to_epoch_seconds("2024-02-29T23:59:59"),
        times.EPOCH_SECONDS_RANGE[1],
    ]
    fields = F.concat_ws(
        " ",
        times.format_iso_utc(F.col("x")),
        times.epoch_to_hour(F.col("x")),
        times.day_name(times.epoch_to_weekday(F.col("x"))),
        times.epoch_to_month_label(F.col("x")),
        times.month_label(times.epoch_to_month_number(F.col("x"))),
    )
    expected = [
        f"{t.isoformat()} {t.hour} {t:%a %Y-%m %Y-%m}" for t in map(instant, seconds)
    ]
    assert evaluate_expression(spark, fields, seconds, BIGINT) == expected


@pytest.mark.parametrize(
    "zone", ["America/New_York", "Asia/Kathmandu", "Australia/Lord_Howe"]
)
def test_local_time_follows_daylight_saving(spark, zone):
    seconds = range(
        to_epoch_seconds("2024-03-01"), to_epoch_seconds("2024-11-10"), 1_799
    )
    hours = evaluate_expression(
        spark,
        times.epoch_to_hour(times.to_local_seconds(F.col("x"), F.lit(zone))),
        seconds,
        BIGINT,
    )
    assert hours == [
        instant(second).astimezone(ZoneInfo(zone)).hour for second in seconds
    ]


def test_parse_object_accepts_only_single_complete_json_object(spark):
    valid_inputs = ["{}", ' {"other": [1]}\n', '{"n": "wrong type"}']
    # Deliberately invalid for this test.
    invalid_inputs = [
        None,
        "",
        "null",
        "[]",
        "[{}]",
        "7",
        '"{}"',
        "{",
        "{}}",
        "{}{}",
        "{},{}",
        "{} x",
        "{'n': 1}",
        '{"n": NaN}',
    ]
    invalid_inputs += [
        '{},"x":1',
        "{}}]]<html>",
        '{}},{"x":1',
        "{}]",
        '{},"x"]',
        '{"n": [1',
        '{"n": "',
    ]
    is_parsed = evaluate_expression(
        spark,
        parse_object(spark, F.col("x"), "struct<n: int>").isNotNull(),
        valid_inputs + invalid_inputs,
    )
    assert is_parsed == [True] * len(valid_inputs) + [False] * len(invalid_inputs)
