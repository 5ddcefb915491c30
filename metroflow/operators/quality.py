"""Declared data-quality checks and a report of their results.

Each check counts violations with a distributed aggregation or anti-join and
returns one row; a check passes when it counts nothing. Checks never change
the rows of the model they inspect.

* ``unique``          - distinct non-NULL values that occur more than once
* ``not_null``        - rows where the column is NULL
* ``relationships``   - rows whose non-NULL value is missing from the parent column
* ``accepted_values`` - distinct non-NULL values outside the accepted list

All row-level checks of one model (not-null, accepted values, relationships
to a parent small enough to broadcast) are answered by a single scan.

For tables that grow part by part, ``summarise_part`` keeps what the checks find
in one part and ``standing_by_part`` adds the summaries up, so that a new part is
checked without reading the earlier ones again.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metroflow.operators.lookups import is_small

REPORT_SCHEMA = "model string, column_name string, check_name string, violations bigint, severity string"


@dataclass
class Check:
    """One declared check on ``model.column``."""

    model: str
    column: str
    name: str
    severity: str = "warn"
    parent: tuple[str, str] | None = None  # (parent model, parent column) for relationships
    values: Sequence = field(default_factory=tuple)  # accepted values


def _labelled(df: DataFrame, check: Check, *more: str) -> DataFrame:
    return df.select(
        F.lit(check.model).alias("model"),
        F.lit(check.column).alias("column_name"),
        F.lit(check.name).alias("check_name"),
        F.col("violations").cast("long").alias("violations"),
        F.lit(check.severity).alias("severity"),
        *more,
    )


def unique_violations(df: DataFrame, column: str) -> DataFrame:
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.count_if(F.col("n") > 1).alias("violations"))


def not_null_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row with a ``<column>`` count of NULLs for each column, from one scan."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])


def relationship_violations(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    keys = parent.select(F.col(parent_column).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    orphans = child.where(F.col(column).isNotNull()).join(keys, F.col(column) == F.col("_parent_key"), "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("violations"))


def accepted_values_violations(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    bad = df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
    return bad.agg(F.count_distinct(column).alias("violations"))


def _one_scan(
    df: DataFrame, checks: list[Check], models: dict[str, DataFrame], parents: dict
) -> tuple[DataFrame, list[Check]]:
    """Answer a model's not-null, accepted-values and small-parent relationship checks in one scan.

    Parent keys of a relationship are joined with a size-checked broadcast
    (distinct keys, so no row is repeated); checks whose parent is too large
    to broadcast are returned for a separate anti-join.
    """
    df_joined = df
    counted: list[tuple[Check, object]] = []
    rest: list[Check] = []
    for i, c in enumerate(checks):
        col = F.col(c.column)
        if c.name == "not_null":
            counted.append((c, F.count_if(col.isNull())))
        elif c.name == "accepted_values":
            counted.append((c, F.count_distinct(F.when(col.isNotNull() & ~col.isin(list(c.values)), col))))
        elif c.name == "relationships":
            key = f"_parent_key_{i}"
            if c.parent not in parents:
                pm, pc = c.parent
                keys = models[pm].select(F.col(pc).alias("_k")).where(F.col("_k").isNotNull()).distinct()
                parents[c.parent] = (keys, is_small(keys))
            keys, small = parents[c.parent]
            if small:
                df_joined = df_joined.join(F.broadcast(keys.withColumnRenamed("_k", key)), col == F.col(key), "left")
                counted.append((c, F.count_if(col.isNotNull() & F.col(key).isNull())))
            else:
                rest.append(c)
        else:
            rest.append(c)
    if not counted:
        return None, rest
    row = df_joined.agg(*[expr.alias(f"_v{i}") for i, (_, expr) in enumerate(counted)])
    entries = [
        F.struct(
            F.lit(c.model).alias("model"),
            F.lit(c.column).alias("column_name"),
            F.lit(c.name).alias("check_name"),
            F.col(f"_v{i}").cast("long").alias("violations"),
            F.lit(c.severity).alias("severity"),
        )
        for i, (c, _) in enumerate(counted)
    ]
    return row.select(F.inline(F.array(*entries))), rest


def _violations(models: dict[str, DataFrame], checks: Iterable[Check]) -> DataFrame:
    """One row per check with its violations and severity."""
    checks = list(checks)
    parts: list[DataFrame] = []
    by_model: dict[str, list[Check]] = {}
    parents: dict = {}
    for c in checks:
        if c.name not in {"unique", "not_null", "relationships", "accepted_values"}:
            raise ValueError(f"unknown check {c.name}")
        by_model.setdefault(c.model, []).append(c)
    for model, model_checks in by_model.items():
        row_level = [c for c in model_checks if c.name != "unique"]
        scanned, rest = _one_scan(models[model], row_level, models, parents)
        if scanned is not None:
            parts.append(scanned)
        for c in rest:
            pm, pc = c.parent
            parts.append(_labelled(relationship_violations(models[c.model], c.column, models[pm], pc), c))
        for c in model_checks:
            if c.name == "unique":
                parts.append(_labelled(unique_violations(models[c.model], c.column), c))
    return reduce(DataFrame.unionByName, parts)


def _status() -> Column:
    return F.when(F.col("violations") == 0, F.lit("pass")).otherwise(F.col("severity")).alias("status")


def run_checks(models: dict[str, DataFrame], checks: Iterable[Check]) -> DataFrame:
    """Evaluate ``checks`` over ``models``; one row per check with its status.

    Each model is scanned once for its row-level checks; every ``unique``
    check adds one aggregation on its column. ``status`` is ``pass`` when the
    check counts no violation, else its severity.
    """
    return _violations(models, checks).select("model", "column_name", "check_name", "violations", _status())


def summarise_part(models: dict[str, DataFrame], checks: Iterable[Check]) -> DataFrame:
    """What ``checks`` find in one part of the ``models``, in a form that adds up over parts.

    One row per check with its violations and a NULL ``value``. Accepted-values
    checks count 0 there and add one row per ``value`` outside their list, because
    a value that two parts hold is one violation. A ``unique`` check adds up only
    if equal keys always lie in one part, as keys made from the pickup time do
    where parts are spans of pickup time.
    """
    checks = list(checks)
    listed = [c for c in checks if c.name == "accepted_values"]
    counted = _violations(models, [c for c in checks if c.name != "accepted_values"])
    parts = [counted.withColumn("value", F.lit(None).cast("string"))]
    for c in listed:
        col = F.col(c.column)
        bad = models[c.model].where(col.isNotNull() & ~col.isin(list(c.values))).select(col.cast("string").alias("value")).distinct()
        # The row that every check has, with or without violations.
        none = counted.sparkSession.range(0, 1, 1, 1).select(F.lit(None).cast("string").alias("value"))
        found = none.union(bad).withColumn("violations", F.col("value").isNotNull().cast("long"))
        parts.append(_labelled(found, c, "value"))
    return reduce(DataFrame.unionByName, parts)


def standing_by_part(summaries: DataFrame, part: str) -> DataFrame:
    """How the checks stand after every part, over all parts up to it in the order of the column ``part``.

    ``summaries`` holds the rows of ``summarise_part`` for every part. A value
    outside an accepted list counts from the first part that holds it.
    """
    check = ["model", "column_name", "check_name", "severity"]
    first_seen = summaries.where("value IS NOT NULL").groupBy(*check, "value").agg(F.min(part).alias(part), F.min("violations").alias("violations"))
    new = summaries.where("value IS NULL").unionByName(first_seen).groupBy(part, *check).agg(F.sum("violations").alias("violations"))
    so_far = F.sum("violations").over(Window.partitionBy(*check).orderBy(part))
    return new.withColumn("violations", so_far).select(part, "model", "column_name", "check_name", "violations", _status())
