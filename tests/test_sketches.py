"""Compare sketch estimates with exact results on inputs large enough to force approximation."""

from collections import defaultdict

import numpy as np
import pytest

from rookery.operators import sketches
from tests.support import records, create_input_df, collect_tuples


def add_bulk_games(spark, edge_case_tables, *column_exprs: str):
    """Union the edge-case games with 200,000 synthetic rows that set only time_class and the given columns."""
    bulk_df = spark.range(200_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 'daily', 'blitz') AS time_class", *column_exprs
    )
    return create_input_df(spark, "games", edge_case_tables["games"]).unionByName(
        bulk_df, allowMissingColumns=True
    )


def test_distinct_opponents(spark, awkward):
    games_df = add_bulk_games(
        spark,
        awkward,
        "id * 30 AS end_time",
        "concat(if(id % 2 = 0, 'É', 'é'), id % 70001) AS opponent",
    )
    opponents_by_group = defaultdict(list)
    for end_time, time_class, opponent in collect_tuples(
        games_df.select("end_time", "time_class", "opponent")
    ):
        month = str(np.datetime64(end_time, "s"))[:7]
        for group in (
            [(month, time_class), (month, "all"), ("all", time_class), ("all", "all")]
            if opponent
            else []
        ):
            opponents_by_group[group].append(opponent.lower())

    estimates = {
        (month, time_class): counts
        for month, time_class, *counts in collect_tuples(
            sketches.estimate_distinct_opponents(games_df)
        )
    }
    assert estimates == {
        group: [len(names), pytest.approx(len(set(names)), rel=0.03)]
        for group, names in opponents_by_group.items()
    }

    for variant_df in (
        games_df.union(games_df),
        games_df.orderBy("opponent").coalesce(1),
    ):
        variant_estimates = collect_tuples(
            sketches.estimate_distinct_opponents(variant_df)
        )
        assert all(
            n_opponents == estimates[month, time_class][1]
            for month, time_class, _, n_opponents in variant_estimates
        )


def test_accuracy_quantiles(spark, awkward):
    games_df = add_bulk_games(
        spark,
        awkward,
        "int(id % 401) AS my_rating",
        "float(sqrt(pmod(hash(id), 10000))) AS my_accuracy",
    )
    accuracies_by_group = defaultdict(list)
    for time_class, rating, accuracy in collect_tuples(
        games_df.select("time_class", "my_rating", "my_accuracy")
    ):
        if rating > 0 and accuracy is not None:
            accuracies_by_group[time_class, rating // 200 * 200].append(accuracy)

    for row in records(sketches.estimate_accuracy_quantiles(games_df)):
        values = np.array(
            accuracies_by_group.pop((row["time_class"], row["rating_band"]))
        )
        assert row["n_games"] == len(values)
        for column, quantile in {"p10": 0.1, "p50": 0.5, "p90": 0.9}.items():
            assert row[column] in values
            assert (
                (values < row[column]).mean() - 0.002
                <= quantile
                <= (values <= row[column]).mean() + 0.002
            )
    assert not accuracies_by_group


def test_frequent_lines_in_high_cardinality_input(spark):
    last_move_expr = """
        CASE WHEN id % 1000 < 300 THEN 'Common' WHEN id % 1000 < 305 THEN 'Borderline'
             WHEN id % 1000 < 309 AND id > 1000 THEN 'JustTooRare' ELSE concat('Rare', id) END
    """
    games_df = spark.range(200_000, numPartitions=6).selectExpr(
        f"concat('[Tag \"x\"] 1. a {{aside}} b 2. c d 3. e f 4. g ', {last_move_expr}, ' 5. Later', id) AS pgn"
    )
    short_or_null_pgn_df = spark.range(5_000).selectExpr(
        "if(id % 2 = 0, '1. a b 2. c d 3. e f 4. g', NULL) AS pgn"
    )
    assert sorted(
        collect_tuples(
            sketches.find_frequent_lines(games_df.union(short_or_null_pgn_df))
        )
    ) == [
        ("a b c d e f g Borderline", pytest.approx(1_000, abs=100), 200_000),
        ("a b c d e f g Common", pytest.approx(60_000, abs=100), 200_000),
    ]
