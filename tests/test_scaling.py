"""Test physical plan properties that affect cluster scalability but are not visible in query results."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rookery import GameHistory, GameStore, files
from rookery.operators import factors
from rookery.operators.keys import get_latest_per_key
from rookery.operators.local_time import with_local_time
from rookery.plans.catalog import PINNED_JOBS
from rookery.plans.games import games_by_date_range
from rookery.scratch import Workspace, checkpoint, get_scratch_root, stage
from rookery.sources.tables import read_table
from tests.support import make_game, create_input_df, collect_tuples


@pytest.fixture
def plan_of(capsys, set_conf):
    set_conf(
        {
            "spark.sql.maxMetadataStringLength": "5000",
            "spark.sql.debug.maxToStringFields": "200",
        }
    )

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        "games_by_attributes",
        "rating_history",
        "store_summary",
        "opening_stats",
        "play_sessions",
        "join_factors",
        "head_to_head",
    ],
)
def test_unused_pgn_column_is_pruned(spark, awkward_dir, plan_of, job):
    read_schemas = re.findall(
        r"ReadSchema: (\S+)", plan_of(PINNED_JOBS[job](spark, awkward_dir))
    )
    assert read_schemas and not any("pgn" in schema for schema in read_schemas)


@pytest.mark.parametrize(
    "job, pushed",
    [
        (
            "games_by_attributes",
            "EqualTo(time_class,rapid), EqualTo(color,white), EqualTo(result,win)",
        ),
        ("games_by_date_range", "LessThanOrEqual(end_datetime,2024-12-31Z)"),
        ("opening_stats", "IsNotNull(eco_code)"),
    ],
)
def test_filters_are_pushed_down(spark, awkward_dir, plan_of, job, pushed):
    assert pushed in plan_of(PINNED_JOBS[job](spark, awkward_dir))


@pytest.mark.parametrize(
    "job", ["first_games", "most_played_openings", "best_openings", "worst_openings"]
)
def test_top_n_queries_avoid_global_sort(spark, awkward_dir, plan_of, job):
    plan = plan_of(PINNED_JOBS[job](spark, awkward_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "job", ["archive_months", "raw_games", "normalize_games", "filter_time_classes"]
)
def test_json_is_parsed_once_in_jvm(spark, awkward_dir, plan_of, job):
    plan = plan_of(PINNED_JOBS[job](spark, awkward_dir))
    assert plan.count("parseJson") == 1 and "Python" not in plan


def test_date_bounds_prune_partitions_and_downstream_filters_are_pushed_down(
    spark, tmp_path, plan_of
):
    GameStore(spark, tmp_path).save_games(
        create_input_df(spark, "games", [make_game(1)])
    )
    bounds = {"start_date": "2024-02-10", "end_date": "2024-03"}
    for games_df in (
        GameHistory(spark, tmp_path).games(**bounds),
        games_by_date_range(spark, tmp_path, **bounds),
    ):
        plan = plan_of(games_df.filter("opponent = 'Bo'"))
        (partition_filters,) = re.findall(r"PartitionFilters: \[(.*?)\]", plan)
        assert (
            ">= 2024-02)" in partition_filters
            and "<= 2024-03Z)" in partition_filters
            and "EqualTo(opponent,Bo)" in plan
        )


@pytest.mark.parametrize("job", ["normalize_games", "upsert_changes", "verify_results"])
def test_shuffle_keys_exclude_pgn_and_payload(spark, awkward_dir, plan_of, job):
    shuffle_keys = re.findall(
        r"hashpartitioning\(.*", plan_of(PINNED_JOBS[job](spark, awkward_dir))
    )
    assert shuffle_keys and not any(
        re.search(r"\b(pgn|payload)#", key) for key in shuffle_keys
    )


def test_latest_per_key_deduplicates_map_side_before_shuffle(
    spark, awkward_dir, plan_of
):
    plan = plan_of(
        get_latest_per_key(
            read_table(spark, awkward_dir, "incoming_games"),
            ["game_id"],
            ["arrival_id"],
        )
    )
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_time_zone_and_factor_joins_spread_skewed_key_without_broadcast(
    spark, plan_of, set_conf
):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    set_conf({"spark.sql.shuffle.partitions": "32"})
    ids_df = spark.range(90_000, numPartitions=8)
    games_df = ids_df.selectExpr(
        "if(id % 3 = 0, '0', string(id)) AS username",
        "id % 80000 AS end_time",
        "id AS game_id",
    )
    players_df = ids_df.selectExpr("string(id) AS username", "'UTC' AS time_zone")
    factors_df = ids_df.selectExpr(
        "string(id) AS username",
        "date_from_unix_date(int(id % 2)) AS local_day",
        "id AS entry_id",
        "1 AS y",
    )

    local_time_df = with_local_time(games_df, players_df)
    joined_df = factors.join_daily_factors(
        local_time_df, factors.get_latest_entries(factors_df)
    )
    assert collect_tuples(
        joined_df.filter("username = '0'").agg(F.count("*"), F.sum("y"))
    ) == [(30_000, 30_000)]
    for df in (local_time_df, joined_df):
        partition_counts_df = (
            df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
        )
        partition_sizes = [n for (n,) in collect_tuples(partition_counts_df, "count")]
        assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 9_000


def test_workspace_cleans_up_only_its_own_tables(spark):
    external_df = stage(spark.range(3))
    with Workspace(spark) as workspace:
        staged_file, *_ = workspace.stage(spark.range(3)).inputFiles()
        workspace.discard(external_df)
        assert files.exists(spark, staged_file)
    assert not files.exists(spark, staged_file) and external_df.count() == 3


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        path.startswith(f"file://{checkpoint_dir}/")
        for path in stage(spark.range(3)).inputFiles()
    )
    assert (
        checkpoint(spark.range(3)).count() == 3
        and checkpoint_dir in spark.sparkContext.getCheckpointDir()
    )


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)
