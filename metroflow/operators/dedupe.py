"""Keep one row per key, chosen by a repeatable order.

The survivor is the row whose tie-break columns sort first ascending with NULLs
last. It is found with an aggregation, ``min`` over a struct of
``(is_null, value)`` pairs, rather than a ``row_number`` window: the aggregate
combines rows map-side before the shuffle, so a key that holds a third of all
rows is reduced inside each input task instead of landing whole in one task,
and the answer does not depend on input order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_struct(order_cols: Sequence[str]) -> Column:
    fields = []
    for i, c in enumerate(order_cols):
        # (is_null, value): false sorts before true, so NULLs come last.
        fields.append(F.col(c).isNull().alias(f"n{i}"))
        fields.append(F.col(c).alias(f"v{i}"))
    return F.struct(*fields)


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    keep_cols: Sequence[str] | None = None,
    also: Sequence[Column] = (),
) -> DataFrame:
    """One row per ``keys``: the row whose ``order_cols`` sort first, NULLs last.

    Returns the key columns followed by ``keep_cols`` (default: every column
    of ``df``) from the chosen row. ``also`` adds named aggregates over all rows
    of the key, worked out in the same pass.
    """
    keep_cols = list(keep_cols if keep_cols is not None else df.columns)
    order_cols, key_names = list(order_cols), list(keys)
    carried = [c for c in keep_cols if c not in key_names]
    if all(c in order_cols for c in carried):
        # The ordering struct already holds every carried value: ship it once.
        grouped = df.groupBy(*key_names).agg(F.min(_order_struct(order_cols)).alias("_w"), *also)
        values = [F.col(f"_w.v{order_cols.index(c)}").alias(c) for c in carried]
    else:
        winner = F.min(F.struct(_order_struct(order_cols).alias("o"), F.struct(*carried).alias("row")))
        grouped = df.groupBy(*key_names).agg(winner.alias("_w"), *also)
        values = [F.col(f"_w.row.{c}").alias(c) for c in carried]
    return grouped.select(*key_names, *values, *[c for c in grouped.columns if c not in key_names and c != "_w"])
