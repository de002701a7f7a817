"""Sample a corpus to meet target token shares by source, language and topic simultaneously.

Documents with the same value in every dimension form a cell. Iterative proportional fitting (raking) scales
each cell's sampling probability to the token targets of each dimension in turn, until convergence
(Deming and Stephan, 1940). Each document is then sampled with its cell's probability.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.frames import unique_column_name
from rookery.operators.keys import salted_lookup_join
from rookery.scratch import Workspace, stage

logger = logging.getLogger(__name__)

# Up to this many cells, rake on the driver and broadcast the result. Above it, rake in Spark and use a salted join.
LOCAL_CELLS = 500_000

MAX_SWEEPS = 200
TOLERANCE = 1e-7
_GAP_WARNING_THRESHOLD = 0.01


@dataclass(frozen=True)
class Tempered:
    """Weights each value by its token count raised to `exponent`: 1 keeps the original mix, 0 makes it uniform."""

    exponent: float


Target = Tempered | Mapping[object, float]


def mix_to_targets(
    docs: DataFrame,
    targets: Mapping[str, Target],
    token_share: float = 0.5,
    tokens: str = "n_tokens",
    seed: int = 0,
) -> DataFrame:
    """Add `probability` and `selected` to `docs` to sample `token_share` of the tokens counted in column `tokens`.

    `targets` maps each column to balance to either per-value weights or a `Tempered`. Null is treated
    as a regular value. Omitted values get weight 0, and weights are normalized over the values that have
    tokens. Sampling is without replacement, so a value with too few tokens is included in full, and a warning
    reports the deviation from the targets. A document whose token count is null, 0 or negative has
    probability 0.

    Sampling is deterministic, based on a hash of `doc_id` and `seed`. Rows that share an id get the same
    random draw, as do all rows with a null id.
    """
    if not targets or not 0 < token_share <= 1:
        raise ValueError(
            "Need at least one target, and a token share above 0 and at most 1."
        )
    cell_hash = _null_safe_hash(*targets)
    with Workspace(docs.sparkSession) as workspace:
        value_cols = [F.col(name).alias(f"value_{i}") for i, name in enumerate(targets)]
        doc_tokens = docs.select(
            cell_hash.alias("cell"), *value_cols, F.col(tokens).alias("tokens")
        ).filter(F.col("tokens") > 0)
        cells = workspace.stage(
            doc_tokens.groupBy(doc_tokens.columns[:-1]).agg(
                F.sum("tokens").cast("double").alias("tokens")
            )
        )
        n_cells, n_tokens = cells.select(F.count("*"), F.sum("tokens")).first()
        cells = workspace.stage(
            _with_targets(cells, list(targets.values()), token_share * (n_tokens or 0))
        )
        if n_cells <= LOCAL_CELLS:
            raked = _rake_in_memory(cells, len(targets), token_share)
        else:
            raked = stage(_rake_in_spark(cells, len(targets), token_share, workspace))
        _warn_on_missed_targets(raked, list(targets), token_share * (n_tokens or 0))

    join_key = unique_column_name(docs, "cell")
    prob_col = unique_column_name(docs, "chance")
    keyed_docs = docs.withColumn(join_key, cell_hash)
    cell_probs = raked.select("cell", "probability").toDF(join_key, prob_col)
    if n_cells <= LOCAL_CELLS:
        joined = keyed_docs.join(F.broadcast(cell_probs), join_key, "left")
    else:
        joined = salted_lookup_join(keyed_docs, cell_probs, [join_key], ["doc_id"])
    probability = F.when(F.col(tokens) > 0, F.col(prob_col)).otherwise(0.0)
    uniform_draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / 2**53
    return joined.withColumns(
        {"probability": probability, "selected": uniform_draw < probability}
    ).drop(join_key, prob_col)


def _with_targets(
    cells: DataFrame, targets: list[Target], token_budget: float
) -> DataFrame:
    """For each dimension i, replace `value_i` with its hash, `margin_i`, and its target token count, `target_i`."""
    hashed = result = cells.withColumns(
        {f"margin_{i}": _null_safe_hash(f"value_{i}") for i in range(len(targets))}
    )
    for i, target in enumerate(targets):
        weights = hashed.groupBy(f"margin_{i}", f"value_{i}").agg(
            _target_weight(target, F.col(f"value_{i}")).alias("weight")
        )
        total_weight = weights.select(F.sum("weight")).first()[0]
        target_tokens = (
            F.col("weight") * (token_budget / total_weight if total_weight else 0)
        ).alias(f"target_{i}")
        result = salted_lookup_join(
            result,
            weights.select(f"margin_{i}", target_tokens),
            [f"margin_{i}"],
            ["cell"],
        )
    return result.drop(*(f"value_{i}" for i in range(len(targets))))


def _target_weight(target: Target, value: Column) -> Column:
    if isinstance(target, Tempered):
        return F.pow(F.sum("tokens"), target.exponent)
    if any(weight < 0 for weight in target.values()):
        raise ValueError("Target weights cannot be negative.")
    weight_expr = F.when(value.isNull(), float(target.get(None, 0)))
    for key, weight in target.items():
        weight_expr = weight_expr.when(value == F.lit(key), float(weight))
    return weight_expr.otherwise(0.0)


def _rake_in_memory(cells: DataFrame, n_dimensions: int, start: float) -> DataFrame:
    table = cells.toArrow().sort_by("cell")
    tokens = table["tokens"].to_numpy()
    probability = np.full(len(table), float(start))
    margins = [
        np.unique(table[f"margin_{i}"].to_numpy(), return_inverse=True)[1]
        for i in range(n_dimensions)
    ]
    for _ in range(MAX_SWEEPS):
        previous = probability
        for i, margin in enumerate(margins):
            margin_totals = np.bincount(margin, tokens * probability)[margin]
            probability = np.minimum(
                probability
                * table[f"target_{i}"].to_numpy()
                / np.where(margin_totals, margin_totals, 1),
                1,
            )
        if np.abs(probability - previous).max(initial=0) < TOLERANCE:
            break
    return cells.sparkSession.createDataFrame(
        table.append_column("probability", pa.array(probability))
    )


def _rake_in_spark(
    cells: DataFrame, n_dimensions: int, start: float, workspace: Workspace
) -> DataFrame:
    probability = F.col("probability")
    raked = workspace.stage(cells.withColumn("probability", F.lit(float(start))))
    for _ in range(MAX_SWEEPS):
        for i in range(n_dimensions):
            margin_totals = raked.groupBy(f"margin_{i}").agg(
                F.sum(F.col("tokens") * probability).alias("reached")
            )
            scaled = F.coalesce(
                F.try_divide(probability * F.col(f"target_{i}"), "reached"), F.lit(0.0)
            )
            updates = {
                "before": F.col("before") if i else probability,
                "probability": F.least(scaled, F.lit(1.0)),
            }
            joined = salted_lookup_join(raked, margin_totals, [f"margin_{i}"], ["cell"])
            previous = raked
            raked = workspace.stage(joined.withColumns(updates).drop("reached"))
            workspace.discard(previous)
        if raked.filter(F.abs(probability - F.col("before")) >= TOLERANCE).isEmpty():
            break
    return raked


def _warn_on_missed_targets(
    raked: DataFrame, dimensions: list[str], token_budget: float
) -> None:
    for i, name in enumerate(dimensions):
        abs_error = F.abs(
            F.sum(F.col("tokens") * F.col("probability")) - F.max(f"target_{i}")
        )
        gap = (
            raked.groupBy(f"margin_{i}")
            .agg(abs_error.alias("missed"))
            .select(F.sum("missed"))
            .first()[0]
        )
        if gap and gap > _GAP_WARNING_THRESHOLD * token_budget:
            logger.warning(
                "The mix misses its targets for %s by %.1f%% of its tokens.",
                name,
                100 * gap / token_budget,
            )


def _null_safe_hash(*columns: str) -> Column:
    """Hash the columns, prefixing each with a null indicator because Spark's hash skips nulls."""
    return F.xxhash64(
        *(part for name in columns for part in (F.col(name).isNull(), F.col(name)))
    )
