"""Differences of cumulative counters between consecutive readings of a device.

Turnstile devices report running totals; the per-interval count is the
difference from the device's previous reading. A plain ``lag`` over a window
partitioned by device would put each device's whole history into one task,
so a device holding a large share of the readings would become one huge task.
Instead the history is split into time buckets (days): ``lag`` runs within
each (device, day), and the first reading of a day takes its predecessor from
a small table holding the last reading of every (device, day), shifted by one
day with a window over that small table. The big window's partitions are
bounded by one device-day, whatever the device.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def counter_deltas(
    readings: DataFrame,
    device: Sequence[str],
    order_by: str,
    counters: dict[str, str],
    split_by: Column | None = None,
) -> DataFrame:
    """Add ``counters[name] = counter - previous counter`` per device, in ``order_by`` order.

    The first reading of a device and negative differences (counter resets)
    give NULL. ``split_by`` (e.g. the reading's day) bounds each window
    partition to one device and bucket; buckets must increase with ``order_by``.
    """
    order = F.col(order_by).asc_nulls_first()
    if split_by is None:
        w = Window.partitionBy(*device).orderBy(order)
        prev = {name: F.lag(c).over(w) for name, c in counters.items()}
        out = readings
    else:
        keys = [*device, "_bucket"]
        bucketed = readings.withColumn("_bucket", split_by)
        w = Window.partitionBy(*keys).orderBy(order)
        last = bucketed.groupBy(*keys).agg(
            F.max_by(F.struct(*[F.col(c).alias(c) for c in counters.values()]), F.col(order_by)).alias("_last")
        )
        by_bucket = Window.partitionBy(*device).orderBy(F.col("_bucket").asc_nulls_first())
        boundary = last.select(*keys, F.lag("_last").over(by_bucket).alias("_prev_bucket"))
        cond = [bucketed[k].eqNullSafe(boundary[k]) for k in keys]
        joined = bucketed.join(boundary, cond, "left").select(bucketed["*"], boundary["_prev_bucket"])
        first_in_bucket = F.row_number().over(w) == 1
        prev = {
            name: F.when(first_in_bucket, F.col("_prev_bucket").getField(c)).otherwise(F.lag(c).over(w))
            for name, c in counters.items()
        }
        out = joined
    for name, counter in counters.items():
        diff = F.col(counter) - prev[name]
        out = out.withColumn(name, F.when(diff >= 0, diff))
    return out.drop("_bucket", "_prev_bucket")
