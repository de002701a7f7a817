"""Tests for the data that jobs write to their output directories."""

from rookery import GameStore
from rookery.plans import health, loading, openings
from rookery.plans.pinned import RUN_TIME
from rookery.schemas import FACTORS
from rookery.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_parquet_files,
    collect_tuples,
)


def read_output_version(spark, output_dir, pattern: str):
    (path,) = output_dir.glob(pattern)
    return spark.read.parquet(str(path))


def test_ingest_is_idempotent_across_restarts_and_reruns(spark, awkward_dir, tmp_path):
    def read_store_state(name: str) -> list[list[tuple]]:
        store = GameStore(spark, tmp_path / name)
        return [
            sorted(collect_tuples(table), key=repr)
            for table in (store.games(), store.fetch_log())
        ]

    input_files = list_parquet_files(awkward_dir)
    loading.incremental_ingest(
        spark, awkward_dir, tmp_path / "plain", run_time=RUN_TIME
    )
    baseline = read_store_state("plain")
    loading.incremental_ingest(
        spark, awkward_dir, tmp_path / "plain", run_time=RUN_TIME
    )
    loading.ingest_restart(spark, awkward_dir, tmp_path / "restarted", RUN_TIME)
    assert read_store_state("plain") == read_store_state("restarted") == baseline
    assert list_parquet_files(awkward_dir) == input_files


def test_recover_opening_codes_updates_only_eco_code(spark, awkward_dir, tmp_path):
    report = openings.recover_opening_codes(spark, awkward_dir, tmp_path)
    stored_games = GameStore(spark, tmp_path).games()
    assert_same_rows(
        *(
            collect_tuples(games.drop("eco_code"))
            for games in (stored_games, read_table(spark, awkward_dir, "games"))
        )
    )
    assert set(collect_tuples(stored_games, "username", "game_id", "eco_code")) == set(
        collect_tuples(report.drop("origin"))
    )


def test_factor_study_publishes_all_games_and_correlations(
    spark, awkward_dir, tmp_path
):
    loading.factor_study(spark, awkward_dir, tmp_path, RUN_TIME)
    games = read_output_version(spark, tmp_path, "factor_study/*/games_with_factors")
    assert (
        games.count()
        == GameStore(spark, tmp_path).games().count()
        > games.dropna("all", subset=FACTORS).count()
    )
    assert_matches_sql(
        read_output_version(spark, tmp_path, "factor_study/*/correlations"),
        "factor_study",
        awkward_dir,
    )


def test_player_days_publishes_new_version_on_each_run(spark, awkward_dir, tmp_path):
    health.player_days(spark, awkward_dir, tmp_path)
    assert_matches_sql(
        read_output_version(spark, tmp_path, "player_days/*"),
        "player_days",
        awkward_dir,
    )
    first_run_files = list_parquet_files(tmp_path)
    health.player_days(spark, awkward_dir, tmp_path)
    assert first_run_files < list_parquet_files(tmp_path)
