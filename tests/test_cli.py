"""End-to-end CLI tests, from JSON files to published tables. All responses are synthetic."""

import json
import re
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from rookery.cli import main
from rookery.plans.catalog import JOBS
from tests.support import (
    NEW_YEAR_EPOCH,
    make_archive,
    make_archive_list,
    make_game,
    write_input_tables,
    make_fetch_log_entry,
    make_raw_game,
    collect_tuples,
)

FAILED_MONTHS_OUTPUT = [
    "2 months failed and will be tried again:",
    "  007 2024-02: unreadable",
    "  007 2024-03: missing",
]


@pytest.fixture
def landed(tmp_path):
    files = {
        "index/username=007/50.json": make_archive_list(
            0, [(2024, month) for month in (1, 2, 3)]
        )["body"],
        "archives/username=007/year=2024/month=1/100.json": json.dumps(
            {"games": [make_raw_game(1, fen="old")]}
        ),
        "archives/username=007/year=2024/month=1/200.json": json.dumps(
            {
                "games": [
                    make_raw_game(1, fen="new"),
                    make_raw_game(2, fen="é", time_class="bullet"),
                ]
            },
            indent=2,
        ),
        "archives/username=007/year=2024/month=2/100.json": '{"games": [{"url": "cut off on purpose',
        "archives/username=007/year=2024/month=3/100.json": "",
    }
    for relative_path, body in files.items():
        path = tmp_path / "landed" / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(body)
    return tmp_path / "landed"


def test_ingest_report_and_run_end_to_end(spark, landed, tmp_path, capsys):
    store_dir, report_dir, result_dir = (
        tmp_path / name for name in ("store", "report", "result")
    )
    main(
        f"ingest --landed {landed} --store {store_dir} --players 007 --time-classes rapid bullet".split()
    )
    output_lines = capsys.readouterr().out.splitlines()
    assert output_lines == [
        "Loaded 2 games from 1 months.",
        *FAILED_MONTHS_OUTPUT,
        "The store holds 2 games.",
    ]

    main(f"report --store {store_dir} --output {report_dir}".split())
    assert collect_tuples(
        spark.read.parquet(str(report_dir / "summary")), "total_games"
    ) == [(2,)]
    assert {path.name for path in report_dir.iterdir()} == {
        *("overview", "summary", "rapid_ratings", "blitz_ratings", "by_hour", "by_day"),
        *("most_played_openings", "best_openings", "worst_openings"),
    }

    main(f"run first_games --tables {store_dir} --n 1 --save {result_dir}".split())
    assert collect_tuples(
        spark.read.parquet(str(result_dir)), "username", "game_id", "fen"
    ) == [("007", "1", "new")]


def test_ingest_reloads_partial_month(spark, landed, tmp_path, capsys):
    command = f"ingest --landed {landed} --store {tmp_path / 'store'}".split()
    main(command)
    (landed / "archives/username=007/year=2024/month=1/300.json").write_text(
        json.dumps({"games": [make_raw_game(3)]})
    )
    main([*command, "--reload-partial"])
    assert capsys.readouterr().out.splitlines()[5:] == [
        "Reloaded 1 months that were logged before they ended.",
        "Loaded 0 games from 0 months.",
        *FAILED_MONTHS_OUTPUT,
        "The store holds 2 games.",
    ]


def test_factor_correlation_reads_store_and_factors_from_separate_directories(
    spark, tmp_path
):
    losing_player = {"username": "Ada", "rating": 1500, "result": "resigned"}
    raw_games = [
        make_raw_game(1),
        make_raw_game(2, end_time=NEW_YEAR_EPOCH + 86_400, white=losing_player),
    ]
    archive_lists = [make_archive_list(1, [(2024, 1)])]
    archives = [make_archive(1, raw_games)]
    responses_dir = write_input_tables(
        tmp_path / "in", archive_lists=archive_lists, monthly_archives=archives
    )
    sleep_records = [
        {
            "entry_id": d,
            "username": "Ada",
            "local_day": date(2024, 1, d),
            "sleep_hours": 9.0 - d,
        }
        for d in (1, 2)
    ]
    health_dir = write_input_tables(
        tmp_path / "health", daily_factors=sleep_records, tracked_players=[]
    )

    main(
        f"ingest --tables {responses_dir} --store {tmp_path}/store --player-buckets 2".split()
    )
    main(
        f"run factor_correlation --tables {tmp_path}/store {health_dir} --save {tmp_path}/result".split()
    )
    correlations = dict(
        collect_tuples(spark.read.parquet(f"{tmp_path}/result"), "factor", "pearson_r")
    )
    assert correlations["sleep_hours"] == pytest.approx(1)


def test_jobs_default_to_current_time_and_no_filters(spark, tmp_path):
    now = datetime.now(UTC)
    months = [(2024, 1), (now.year, now.month)]
    games = [
        make_game(
            1,
            end_time=int(now.timestamp()) - 60,
            result="loss",
            color="black",
            time_class="daily",
        )
    ]
    archive_lists = [make_archive_list(1, months)]
    fetch_log = [make_fetch_log_entry(*month) for month in months]
    data_dir = write_input_tables(
        tmp_path, archive_lists=archive_lists, fetch_log=fetch_log, games=games
    )
    assert (
        collect_tuples(JOBS["pending_months"](spark, data_dir), "year", "month")
        == months[1:]
    )
    for job in ("games_by_attributes", "games_by_date_range", "rating_forecast"):
        assert JOBS[job](spark, data_dir).count() == 1


def test_follow_ingests_existing_landed_files(spark, landed, tmp_path, capsys):
    main(f"follow --landed {landed} --store {tmp_path / 'store'}".split())
    assert capsys.readouterr().out == "The store holds 1 games.\n"


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_job_guide_covers_every_job():
    guide = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert re.findall(r"^### (\w+)", guide, re.MULTILINE) == list(JOBS)
