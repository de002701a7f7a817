"""Tests for parsing half-moves and tags from synthetic, often deliberately malformed PGN."""

import random
import re

from rookery.operators import moves
from rookery.plans.games import game_moves
from tests.support import (
    assert_same_rows,
    make_game,
    run_sql,
    create_input_df,
    collect_tuples,
)


def reference_half_moves(row):
    """Yield half-moves by masking comments, then tags (preserving offsets), and reading clocks from the original PGN."""
    pgn = masked_pgn = row["pgn"] or ""
    for pattern in (r"(?s)\{.*?\}", r"(?s)\[.*?\]"):
        masked_pgn = re.sub(pattern, lambda match: " " * len(match[0]), masked_pgn)
    move_matches = list(re.finditer(r"(?a)(?<!\S)[A-Za-z]\S*", masked_pgn))
    time_control = re.fullmatch(
        r"([0-9]{1,9})(?:\+([0-9]{1,9}))?", row["time_control"] or ""
    )
    clocks = [time_control and float(time_control[1])] * 2
    for ply, move in enumerate(move_matches, start=1):
        trailing_text = pgn[
            move.end() : move_matches[ply].start() if ply < len(move_matches) else None
        ]
        clock_match = re.search(
            r"(?a)\[%clk (\d{1,9}):(\d\d):(\d\d(?:\.\d+)?)\]", trailing_text
        )
        clocks.append(
            clock_match
            and int(clock_match[1]) * 3_600
            + int(clock_match[2]) * 60
            + float(clock_match[3])
        )
        seconds_spent = (
            clocks[-3] + int(time_control[2] or 0) - clocks[-1]
            if time_control and clock_match and clocks[-3] is not None
            else None
        )
        yield row["username"], row["game_id"], ply, move[0], ply % 2 == (
            row["color"] == "white"
        ), clocks[-1], seconds_spent


def test_computes_time_spent_per_move(spark):
    pgn = '[White "x"] 1. e4 {[%clk 0:03:01.5]} 1... c5 {[%clk 0:02:50]} '
    pgn += "2. Nf3 d6{a [%clk 0:02:55]} 3. d4 [%clk 0:01:00]"
    game = make_game(1, pgn=pgn, time_control="180+2", color="black")
    assert sorted(
        row[2:]
        for row in collect_tuples(
            moves.parse_half_moves(create_input_df(spark, "games", [game, game]))
        )
    ) == [
        (1, "e4", False, 181.5, 0.5),
        (2, "c5", True, 170.0, 12.0),
        (3, "Nf3", False, None, None),
        (4, "d6", True, 175.0, -3.0),
        (5, "d4", False, 60.0, None),
    ]


def test_malformed_pgn_parsing_matches_reference(spark):
    rng = random.Random(0)
    tokens = [
        *"{}[]  \n\x0b\xa0é",
        "e4",
        "Nf3+",
        "1.",
        "[%clk 0:09:58.25]",
        "{[%clk 1:00:00]}",
        "[%clk 1:0:00]",
    ]
    time_controls = ["600", "180+2", "1/86400", "", None]
    rows = [
        make_game(
            i,
            pgn="".join(rng.choices(tokens, k=i % 40)),
            time_control=time_controls[i % 5],
        )
        for i in range(2_000)
    ]
    rows += [
        make_game("none", pgn=None),
        make_game(
            "long", pgn="1. e4 {[%clk 0:01:00]} " * 20_000 + "[" + "{a}" * 20_000 + "]"
        ),
    ]
    expected = [move for row in rows for move in reference_half_moves(row)]
    assert_same_rows(
        collect_tuples(moves.parse_half_moves(create_input_df(spark, "games", rows))),
        expected,
    )


def test_game_moves_publishes_moves_for_sample_data(spark, data_root, tmp_path):
    rows = run_sql(data_root / "sf0.001", "SELECT DISTINCT * FROM games").to_pylist()
    expected = [move for row in rows for move in reference_half_moves(row)]
    assert_same_rows(
        collect_tuples(game_moves(spark, str(data_root / "sf0.001"), str(tmp_path))),
        expected,
    )
    assert list(tmp_path.glob("moves/*/*.parquet"))


def test_verify_results_returns_first_matching_status(spark):
    expected = {
        '[White "ADA"][Black "Ada"][Result "1-0"][Result "0-1"]': (
            "white",
            "win",
            "confirmed",
        ),
        '[White "Bo"][Black "ada"][Result "1-0"]': ("black", "loss", "color_differs"),
        '[White "Ada "][Result "1/2-1/2"]': (None, "draw", "result_differs"),
        '[white "Ada"][Result "1-0"]': (None, "win", "unconfirmed"),
        '[White "Ada"][Result "*"]': ("white", None, "unconfirmed"),
        None: (None, None, "unconfirmed"),
    }
    result_df = moves.verify_results(
        create_input_df(
            spark,
            "games",
            [make_game(i, pgn=pgn) for i, pgn in enumerate(expected)] * 2,
        )
    )
    assert [row[4:] for row in sorted(collect_tuples(result_df))] == list(
        expected.values()
    )
