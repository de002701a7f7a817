import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from rookery import GameStore
from rookery.schemas import FETCH_LOG_SCHEMA, GAMES_SCHEMA
from rookery.sources.partitioned import InterruptedSwapError
from rookery.sources.tables import read_table
from tests.metering import metered
from tests.support import (
    assert_same_rows,
    to_epoch_seconds,
    list_parquet_files,
    make_game,
    make_fetch_log_entry,
    create_input_df,
    collect_tuples,
)

JANUARY = to_epoch_seconds("2024-01-31T23:59:59")
FEBRUARY = to_epoch_seconds("2024-02-01")
MARCH = to_epoch_seconds("2024-03-15")


@pytest.fixture
def store(spark, tmp_path):
    return GameStore(spark, tmp_path / "not" / "there" / "yet")


@pytest.fixture
def games(spark):
    return lambda *rows: create_input_df(spark, "games", rows)


def assert_stored_games_equal(store, *expected_rows):
    assert_same_rows(
        collect_tuples(store.games()), [tuple(row.values()) for row in expected_rows]
    )


def test_missing_store_returns_empty_tables_with_schema(spark, store):
    assert (store.games().schema, store.games().count()) == (GAMES_SCHEMA, 0)
    assert (store.fetch_log().schema, store.fetch_log().count()) == (
        FETCH_LOG_SCHEMA,
        0,
    )
    assert read_table(spark, store.folder, "fetch_log").count() == 0
    assert not Path(store.folder).exists()


def test_save_overwrites_all_existing_data(store, games):
    store.save_games(
        games(make_game(1, end_time=JANUARY), make_game(2, end_time=MARCH))
    )
    new_rows = [
        make_game(3, pgn="é\r\n" * 30_000, fen=""),
        make_game(4, pgn=None),
        make_game(4, pgn=None),
    ]
    store.save_games(games(*new_rows))
    assert_stored_games_equal(store, *new_rows)
    store.save_games(games())
    assert_stored_games_equal(store)


def test_store_can_be_overwritten_with_subset_of_itself(store, games):
    store.save_games(games(make_game(1), make_game(2, "Bo"), make_game(3, "Bo", MARCH)))
    store.save_games(store.games().filter("username = 'Ada'"))
    assert_stored_games_equal(store, make_game(1))


def test_failed_write_leaves_store_unchanged(store, games):
    store.save_games(games(make_game(1), make_game(2, end_time=MARCH)))
    failing_expr = F.when(
        F.col("game_id") == "2", F.raise_error("task failed")
    ).otherwise("changed")
    with pytest.raises(SparkRuntimeException, match="task failed"):
        store.save_games(store.games().withColumn("fen", failing_expr))
    assert_stored_games_equal(store, make_game(1), make_game(2, end_time=MARCH))


def test_upsert_replaces_whole_rows_and_is_idempotent(store, games):
    store.save_games(games(make_game(1), make_game(2)))
    batch = [make_game(2, result="loss", my_accuracy=None), make_game(3)]
    for _ in range(2):
        store.upsert_games(games(*batch))
        assert_stored_games_equal(store, make_game(1), *batch)


def test_upsert_counts_each_new_key_once(store, games):
    assert store.upsert_games(games(make_game(1), make_game(1), make_game(2))) == 2
    batch_df = games(
        make_game(2, end_time=MARCH),
        make_game(3),
        make_game(3, end_time=MARCH),
        make_game(1, "Bo"),
    )
    assert [store.upsert_games(batch_df) for _ in range(2)] == [2, 0]


def test_upsert_keeps_highest_version_across_partitions(spark, store, games):
    store.save_games(games(make_game(9, end_time=JANUARY)))
    versions = [
        make_game(9, end_time=JANUARY),
        make_game(1, end_time=JANUARY),
        make_game(1, end_time=MARCH),
    ]
    batch_df = create_input_df(
        spark,
        "incoming_games",
        [{**row, "arrival_id": i} for i, row in enumerate(versions)],
    )
    store.upsert_games(batch_df, version=["arrival_id"])
    assert_stored_games_equal(store, versions[0], versions[2])


def test_upsert_clears_partition_when_its_only_row_moves(store, games):
    store.save_games(games(make_game(1, end_time=0), make_game(2, end_time=MARCH)))
    store.upsert_games(games(make_game(1, end_time=MARCH)))
    assert_stored_games_equal(
        store, make_game(1, end_time=MARCH), make_game(2, end_time=MARCH)
    )
    store.upsert_games(games(make_game(3, end_time=0)))
    assert collect_tuples(store.games(end_date="1970"), "game_id") == [("3",)]


def test_upsert_rewrites_only_partitions_with_updated_rows(store, games):
    store.save_games(
        games(
            make_game(1, end_time=JANUARY),
            make_game(2, end_time=FEBRUARY),
            make_game(3, end_time=MARCH),
        )
    )
    files_before = list_parquet_files(store.folder)
    store.upsert_games(
        games(
            make_game(4, end_time=FEBRUARY), make_game(3, end_time=MARCH, result="draw")
        )
    )
    files_after = list_parquet_files(store.folder)
    assert {path.parent.name for path in files_before - files_after} == {
        "end_month=2024-03"
    }
    assert {path.parent.name for path in files_after - files_before} == {
        "end_month=2024-02",
        "end_month=2024-03",
    }

    store.compact(["2024-02"])
    assert len(list_parquet_files(store.folder)) == 3
    assert sorted(collect_tuples(store.games(), "game_id")) == [
        ("1",),
        ("2",),
        ("3",),
        ("4",),
    ]


def test_store_path_is_not_treated_as_glob(spark, tmp_path, games):
    store = GameStore(spark, tmp_path / "my [old] {store}*")
    store.save_games(games(make_game(1)))
    store.upsert_games(games(make_game(2)))
    assert_stored_games_equal(store, make_game(1), make_game(2))


def test_append_does_not_commit_orphaned_files_from_killed_write(store, games):
    store.save_games(games(make_game(1)))
    (data_file,) = list_parquet_files(store.folder)
    orphaned_dir = (
        Path(store.folder)
        / "games/_temporary/0/task_202401010000_0001_m_000000"
        / data_file.parent.name
    )
    orphaned_dir.mkdir(parents=True)
    (orphaned_dir / "part-00000.parquet").write_bytes(data_file.read_bytes())

    store.upsert_games(games(make_game(2)))
    assert_stored_games_equal(store, make_game(1), make_game(2))


def test_upsert_deduplicates_partitions_outside_batch(store, games):
    store.save_games(games(make_game(1), make_game(1), make_game(1, "Bo")))
    store.upsert_games(games(make_game(2, end_time=MARCH)))
    assert_stored_games_equal(
        store, make_game(1), make_game(1, "Bo"), make_game(2, end_time=MARCH)
    )


def test_upsert_keyed_on_game_id_keeps_one_player_perspective(store, games):
    store.save_games(
        games(make_game(1, "Ada"), make_game(1, "Bo", MARCH), make_game("", "Zed"))
    )
    store.upsert_games(games(make_game("", "Ada")), key=["game_id"])
    assert_stored_games_equal(store, make_game(1, "Bo", MARCH), make_game("", "Ada"))


def test_record_fetches_overwrites_existing_entry_even_if_newer(spark, store):
    store.save_fetch_log(
        create_input_df(
            spark,
            "fetch_log",
            [make_fetch_log_entry(2023, 12, 50), make_fetch_log_entry(2024, 1, 50)],
        )
    )
    store.record_fetches(
        create_input_df(
            spark,
            "fetch_log",
            [
                make_fetch_log_entry(2024, 1, 10),
                make_fetch_log_entry(2024, 1, 20, "ada"),
            ],
        )
    )
    assert sorted(collect_tuples(store.fetch_log())) == [
        ("Ada", 2023, 12, 50),
        ("Ada", 2024, 1, 10),
        ("ada", 2024, 1, 20),
    ]


def test_date_bounds_include_their_whole_period(store, games):
    store.save_games(
        games(
            make_game(1, end_time=JANUARY),
            make_game(2, end_time=FEBRUARY),
            make_game(3, end_time=MARCH),
        )
    )
    for bounds, expected_ids in {
        (None, "2024-01-31"): "1",
        ("2024-02-01", None): "23",
        ("2024-02", "2024-02"): "2",
        ("2024", "2024"): "123",
        ("2024-02-02", "2024-03-14"): "",
    }.items():
        assert (
            "".join(
                sorted(
                    game_id
                    for (game_id,) in collect_tuples(store.games(*bounds), "game_id")
                )
            )
            == expected_ids
        )


@pytest.mark.parametrize("player_buckets", [1, 4])
def test_external_parquet_readers_see_only_current_rows(
    spark, tmp_path, games, player_buckets
):
    store = GameStore(spark, tmp_path, player_buckets)
    path = f"{tmp_path}/games"
    store.save_games(
        games(
            make_game(1, end_time=JANUARY),
            make_game(2, end_time=FEBRUARY),
            make_game(3, "Bo", MARCH),
        )
    )
    store.save_games(games(make_game(1, end_time=JANUARY)))
    assert collect_tuples(spark.read.parquet(path), "end_time") == [(JANUARY,)]
    store.upsert_games(games(make_game(1, end_time=MARCH)))
    assert collect_tuples(spark.read.parquet(path), "end_time") == [(MARCH,)]
    assert pq.read_table(path)["end_time"].to_pylist() == [MARCH]


def test_interrupted_partition_swap_blocks_reads_and_upserts_until_repaired(
    store, games
):
    store.save_games(games(make_game(1), make_game(2, end_time=MARCH)))
    partition_dir = Path(store.folder, "games/end_month=2024-03")
    staging_dir = Path(store.folder, "games/.spark-staging-1")
    staging_dir.mkdir()
    staged_partition_dir = partition_dir.rename(staging_dir / partition_dir.name)
    for operation in (store.games, lambda: store.upsert_games(games(make_game(3)))):
        with pytest.raises(InterruptedSwapError, match="end_month=2024-03"):
            operation()
    staged_partition_dir.rename(partition_dir)
    assert_stored_games_equal(store, make_game(1), make_game(2, end_time=MARCH))


def test_store_persists_bucket_count_and_rewrites_only_affected_bucket(
    spark, tmp_path, games
):
    existing_rows = [make_game(1, f"p{i}") for i in range(40)]
    GameStore(spark, tmp_path, player_buckets=4).save_games(games(*existing_rows))
    store = GameStore(spark, tmp_path)
    files_before = list_parquet_files(tmp_path)
    store.upsert_games(games(make_game(1, "p0", result="draw")))
    assert len({path.parent for path in files_before}) == 4
    assert (
        len({path.parent for path in files_before ^ list_parquet_files(tmp_path)}) == 1
    )
    assert_stored_games_equal(
        store, make_game(1, "p0", result="draw"), *existing_rows[1:]
    )
    with pytest.raises(ValueError, match="4 player buckets"):
        GameStore(spark, tmp_path, player_buckets=8)


def test_upsert_avoids_shuffling_existing_keys_and_shuffles_rewritten_pgn_once(
    spark, store, games, tmp_path
):
    rng = random.Random(0)
    n_games = 2_000
    pgn_bytes = 2_000
    existing_rows = [
        make_game(i, pgn=rng.randbytes(pgn_bytes // 2).hex()) for i in range(n_games)
    ]
    store.save_games(games(*existing_rows))
    store.upsert_games(games())
    with metered(spark, tmp_path / "append") as insert_metrics:
        store.upsert_games(games(make_game("new")))
    with metered(spark, tmp_path / "replace") as update_metrics:
        store.upsert_games(games(make_game(7, result="draw")))
    assert insert_metrics["rows_shuffled"] < 20
    assert (
        n_games * pgn_bytes / 2
        < update_metrics["bytes_shuffled"]
        < 1.2 * n_games * pgn_bytes
    )


def test_upsert_removes_duplicates_introduced_by_later_save(store, games):
    store.upsert_games(games(make_game(1)))
    store.save_games(games(make_game(1), make_game(1)))
    store.upsert_games(games())
    assert_stored_games_equal(store, make_game(1))


def test_rename_players_deduplicates_games_and_keeps_latest_fetch(spark, store, games):
    store.save_games(
        games(
            make_game(1),
            make_game(1, "ADA", MARCH),
            make_game(2, "ada", fen="b"),
            make_game(2, "ADA", MARCH, fen="a"),
        )
    )
    fetch_log = [
        make_fetch_log_entry(2024, 1, 10),
        make_fetch_log_entry(2024, 1, 30, "ada"),
        make_fetch_log_entry(2024, 2, 20),
        make_fetch_log_entry(2024, 2, 5, "ADA"),
    ]
    store.save_fetch_log(create_input_df(spark, "fetch_log", fetch_log))
    store.rename_players(
        spark.sql(
            "VALUES ('ADA', 'Ada'), ('ada', 'Ada') AS renames(username, new_name)"
        )
    )
    assert_stored_games_equal(store, make_game(1), make_game(2, "Ada", MARCH, fen="a"))
    assert sorted(collect_tuples(store.fetch_log())) == [
        ("Ada", 2024, 1, 30),
        ("Ada", 2024, 2, 20),
    ]
