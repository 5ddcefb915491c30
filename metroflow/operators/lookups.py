"""Dimension lookups with a checked broadcast.

A lookup table is broadcast only after its row count has been measured and
found under a bound; beyond the bound the join is left to the planner, which
shuffles both sides (sort-merge) and lets adaptive execution split skewed
keys. The count is taken on the dimension alone, which is cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def is_small(dim: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``dim`` has at most ``row_limit`` rows (counted in place, without moving rows)."""
    return dim.count() <= row_limit


def checked_broadcast(dim: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(dim)`` when it has at most ``row_limit`` rows, else ``dim`` unchanged."""
    return F.broadcast(dim) if is_small(dim, row_limit) else dim


def prefixed(dim: DataFrame, prefix: str, columns: Sequence[str]) -> DataFrame:
    """Rename ``columns`` of a dimension to ``prefix + name`` for a role-playing join."""
    return dim.select(*[F.col(c).alias(prefix + c) for c in columns])


def lookup(
    fact: DataFrame,
    dim: DataFrame,
    on: Column | Sequence[str] | str,
    how: str = "inner",
    row_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join ``fact`` to a lookup ``dim`` (inner, left, left_semi or left_anti)."""
    return fact.join(checked_broadcast(dim, row_limit), on, how)
