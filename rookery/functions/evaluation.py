"""Helpers to avoid re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(*columns: str | Column) -> Column:
    """Project `columns` so that downstream filters reuse their values instead of re-evaluating them.

    Predicate pushdown inlines projected expressions into the filter, which would re-parse each string for
    every condition. A generator acts as a barrier, because Spark does not push down predicates on its output.
    """
    return F.inline(F.array(F.struct(*columns)))
