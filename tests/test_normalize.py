"""Tests for normalizing raw games and archive lists. All responses are synthetic, and some are deliberately malformed."""

import json

import pytest

from rookery.functions.results import DRAW_CODES
from rookery.operators import normalize
from rookery.sources import responses
from tests.support import (
    ABSENT,
    make_archive,
    make_archive_list,
    make_game,
    make_raw_game,
    records,
    create_input_df,
    collect_tuples,
)

AS_BLACK = {
    "color": "black",
    "my_rating": 1480,
    "opponent_rating": 1500,
    "result": "loss",
    "result_detail": "resigned",
    "my_accuracy": 72.5,
    "opponent_accuracy": 80.0,
}
NO_ACCURACIES = {"my_accuracy": None, "opponent_accuracy": None}


def override_white(**overrides) -> dict:
    return {"white": {**make_raw_game()["white"], **overrides}}


def text(pgn: str, num_moves: int) -> tuple[dict, dict]:
    return {"pgn": pgn}, {"pgn": pgn, "num_moves": num_moves}


# Case name -> (raw game overrides, expected changes to the flattened row).
FLATTEN_CASES = {
    "plain": ({}, {}),
    "player on neither side": (
        override_white(username="Cy"),
        {**AS_BLACK, "opponent": "Cy"},
    ),
    "white without a name": (
        override_white(username=None),
        {**AS_BLACK, "opponent": ""},
    ),
    "side with unknown keys only": (
        {"black": {"uuid": "x"}},
        {"opponent": "", "opponent_rating": 0},
    ),
    "quoted rating": (override_white(rating="1499"), {"my_rating": 1499}),
    "fractional rating": (override_white(rating=1499.7), {"my_rating": 1499}),
    **{
        f"rating {invalid_rating}": (
            override_white(rating=invalid_rating),
            {"my_rating": 0},
        )
        for invalid_rating in (None, "unrated", "15d", "NaN", True, 2**40)
    },
    **{
        code: (override_white(result=code), {"result": "draw", "result_detail": code})
        for code in DRAW_CODES
    },
    "result in the wrong case": (
        override_white(result="WIN"),
        {"result": "loss", "result_detail": "WIN"},
    ),
    "no result": (override_white(result=None), {"result": "loss", "result_detail": ""}),
    "end time 0": (
        {"end_time": 0},
        {"end_time": 0, "end_datetime": "1970-01-01T00:00:00+00:00", "day_of_week": 3},
    ),
    "trailing slashes": ({"url": "https://example.org/game/live/101//"}, {}),
    "no url": ({"url": ABSENT}, {"game_id": ""}),
    "number for text": (
        {"time_control": 600, "fen": None},
        {"time_control": "", "fen": ""},
    ),
    "long opening code": ({"eco": "x/openings/A123x"}, {"eco_code": "A123"}),
    **{
        f"opening {name}": ({"eco": f"x/openings/{name}"}, {"eco_code": None})
        for name in ("Dutch", "b20", "F10")
    },
    "both sides numbered": text("1. e4 {[%clk 0:09:58.5]} 1... e5", 2),
    "decimal in a comment": text("1. e4 {eval 0.35} e5 0-1", 2),
    "unclosed tag": text('[Date "2024.01.01" 1. e4', 3),
    "no text": ({"pgn": ABSENT}, {"pgn": "", "num_moves": 0}),
    "not reviewed": ({"accuracies": ABSENT}, NO_ACCURACIES),
    "null accuracies": ({"accuracies": None}, NO_ACCURACIES),
    "mistyped accuracies": (
        {"accuracies": {"white": "80", "black": True}},
        NO_ACCURACIES,
    ),
    "whole accuracy": (
        {"accuracies": {"white": 0, "black": 72.5}},
        {"my_accuracy": 0.0},
    ),
}

REJECTED_PAYLOADS = {
    "unreadable": [None, "", "[]", '{"url": "cut off'],
    "other_class": [
        make_raw_game(time_class=name, black={})
        for name in ("bullet", "Rapid", None, ABSENT)
    ],
    "missing_side": [
        make_raw_game(black=side, end_time=ABSENT)
        for side in (ABSENT, None, {}, "Bo", ["Bo"])
    ],
    "no_end_time": [
        make_raw_game(end_time=time)
        for time in (ABSENT, None, "1704067200", 1704067200.0, 2**62, 2**70)
    ],
}


def parse_test_payloads(spark, payloads):
    serialized_payloads = [
        json.dumps(payload) if isinstance(payload, dict) else payload
        for payload in payloads
    ]
    rows = [
        {"payload_id": i, "username": "Ada", "payload": payload}
        for i, payload in enumerate(serialized_payloads)
    ]
    return responses.parse_payloads(create_input_df(spark, "game_payloads", rows))


@pytest.fixture(scope="module")
def flattened(spark):
    raw_df = parse_test_payloads(
        spark, [make_raw_game(**overrides) for overrides, _ in FLATTEN_CASES.values()]
    )
    return dict(
        zip(
            FLATTEN_CASES,
            records(normalize.flatten(normalize.filter_valid(raw_df))),
            strict=True,
        )
    )


@pytest.mark.parametrize("case", FLATTEN_CASES)
def test_flatten(flattened, case):
    assert flattened[case] == {**make_game(101), **FLATTEN_CASES[case][1]}


@pytest.mark.parametrize("verdict", REJECTED_PAYLOADS)
def test_validation_status_reports_first_failed_check(spark, verdict):
    assert set(
        collect_tuples(
            normalize.with_validation_status(
                parse_test_payloads(spark, REJECTED_PAYLOADS[verdict])
            ),
            "verdict",
        )
    ) == {(verdict,)}


def test_filters_by_time_class(spark):
    raw_df = parse_test_payloads(
        spark, [make_raw_game(time_class=name) for name in ("rapid", "bullet", "daily")]
    )
    assert collect_tuples(
        normalize.keep_time_classes(raw_df, {"daily", "bullet"}), "time_class"
    ) == [("bullet",), ("daily",)]


def test_unnest_preserves_indexes_and_valid_games_around_malformed_elements(spark):
    archives = [
        make_archive(1, [make_raw_game(1), 5, None, make_raw_game(2)]),
        make_archive(2, []),
        make_archive(3, "<html>"),
    ]
    elements = responses.unnest_archives(
        create_input_df(spark, "monthly_archives", archives)
    )
    assert collect_tuples(
        elements, "archive_id", "good", "game_index", "time_class"
    ) == [
        (1, True, 0, "rapid"),
        (1, True, 1, None),
        (1, True, 2, None),
        (1, True, 3, "rapid"),
        (2, True, None, None),
        (3, False, None, None),
    ]


def test_duplicate_json_key_keeps_last_value(spark):
    assert collect_tuples(
        parse_test_payloads(spark, ['{"fen": "first", "fen": "last"}']), "fen"
    ) == [("last",)]


def test_parse_listed_months_skips_invalid_entries_and_failed_responses(spark):
    entries = [
        "a/2024/03/",
        "2024/3",
        "a/1/99",
        None,
        7,
        "a/2024/03\n",
        "a/2024/+4",
        "a/1234567890/1",
        "2024",
    ]
    archive_lists = [
        make_archive_list(1, json.dumps({"archives": entries})),
        make_archive_list(2, [(2020, 1)], status=500),
    ]
    months = responses.parse_listed_months(
        create_input_df(spark, "archive_lists", archive_lists)
    )
    assert sorted(collect_tuples(months)) == [("Ada", 1, 99), ("Ada", 2024, 3)]
