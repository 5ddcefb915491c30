"""Approximate reports checked against brute-force exact answers."""

import math

from pyspark.sql import functions as F

from metroflow.functions.columns import day_of, duration
from metroflow.plans import fhv, hvfhv
from metroflow.sources import tables


def test_distinct_bases_estimate_within_five_percent(spark, sf001):
    typed = fhv.typed_fhv_frame(spark, sf001)
    exact = {r.month: r.n for r in typed.groupBy(F.trunc(day_of("pickup_datetime"), "MM").alias("month")).agg(F.count_distinct("affiliated_base_number").alias("n")).collect()}
    est = {r.month: r.bases_estimate for r in fhv.approx_bases_by_month(typed).collect()}
    assert set(est) == set(exact)
    for m, n in exact.items():
        assert abs(est[m] - n) <= 0.05 * n


def test_zone_pair_estimate_within_five_percent(spark, sf001):
    trips = tables.hvfhv_trips(spark, sf001)
    exact = {r.d: (r.t, r.n) for r in trips.groupBy(day_of("pickup_datetime").alias("d")).agg(
        F.count("*").alias("t"), F.count_distinct("pulocationid", "dolocationid").alias("n")).collect()}
    for r in hvfhv.approx_zone_pairs_by_day(trips).collect():
        t, n = exact[r.pickup_date]
        assert r.trips == t and abs(r.pairs_estimate - n) <= 0.05 * n


def test_duration_percentiles_within_rank_tolerance(spark, sf001):
    trips = tables.hvfhv_trips(spark, sf001)
    per_zone = {}
    for r in trips.select("pulocationid", duration("pickup_datetime", "dropoff_datetime", "minutes").alias("m")).collect():
        per_zone.setdefault(r.pulocationid, []).append(r.m)
    for r in hvfhv.approx_duration_percentiles(trips).collect():
        values = sorted(per_zone[r.pulocationid])
        n = len(values)
        assert r.trips == n
        for q, got in ((0.5, r.p50_minutes), (0.9, r.p90_minutes)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, "estimate is not an actual duration"
            assert min(abs(k - exact_rank) for k in ranks) <= 0.01 * n + 1e-9
