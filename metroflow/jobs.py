"""Every job by name, for the command-line runner.

Each job is a function of ``(spark, data_dir)`` returning a DataFrame; see the
module of each job for what it computes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from metroflow.plans import (
    accounting,
    demand,
    fhv,
    fleet,
    hvfhv,
    ingest,
    layout,
    monthly,
    quality_reports,
    restatement,
    tip_model,
    trips,
    turnstiles,
)
from metroflow.streaming import compaction, rides, spells, warehouse

Job = Callable[[SparkSession, str], DataFrame]


def _jobs_of(module, names: list[str]) -> dict[str, Job]:
    return {n: getattr(module, f"{n}_job") for n in names}


JOBS: dict[str, Job] = {
    **_jobs_of(trips, [
        "monthly_zone_revenue", "stg_green_trips", "stg_yellow_trips", "staging_sample_run", "dim_zones",
        "fact_trips", "daily_trip_counts", "monthly_trips_by_service", "payment_mix_by_month",
        "borough_flow_matrix", "tip_rate_by_zone", "trip_zone_orphans", "payment_type_violations",
    ]),
    **_jobs_of(quality_reports, ["trip_quality_report", "turnstile_quality_report", "trip_star_build"]),
    **_jobs_of(tip_model, ["tip_amount_model"]),
    **_jobs_of(restatement, ["revenue_restatement"]),
    **_jobs_of(accounting, ["trip_row_accounting"]),
    **_jobs_of(demand, ["pickup_demand_forecast"]),
    **_jobs_of(layout, ["trip_lookup_layout"]),
    **_jobs_of(monthly, ["trip_star_monthly_loads"]),
    **_jobs_of(fleet, ["peak_trips_under_way"]),
    **_jobs_of(warehouse, ["stream_rides_to_warehouse"]),
    **_jobs_of(spells, ["stream_zone_busy_spells"]),
    **_jobs_of(compaction, ["compact_ride_log"]),
    **_jobs_of(fhv, [
        "fhv_typed_table", "fhv_bad_pickup_quarantine", "fhv_partitioned_table", "fhv_partitioned_clustered_table",
        "stg_fhv_trips", "fact_fhv_trips", "trip_key_duplicates", "fhv_trip_count", "distinct_bases",
        "trips_without_locations", "distinct_bases_in_range", "fhv_monthly_profile", "shared_ride_share_by_base",
        "approx_distinct_bases_by_month",
    ]),
    **_jobs_of(hvfhv, [
        "trips_on_day", "longest_trip_days", "top_dispatch_bases", "top_zone_pairs", "top_pickup_zones",
        "zone_duration_stats", "hourly_pickups_by_zone", "base_daily_activity",
        "approx_duration_percentiles_by_zone", "approx_distinct_zone_pairs_by_day",
    ]),
    **_jobs_of(turnstiles, [
        "stg_station", "stg_booth", "stg_turnstile", "new_stations", "dim_station", "dim_booth", "fact_turnstile",
        "dim_station_delta", "fact_turnstile_incremental", "turnstile_monthly_loads", "station_interval_ridership",
        "station_daily_ridership", "busiest_stations",
    ]),
    **_jobs_of(ingest, [
        "load_seeds", "land_trips_parquet", "lake_to_warehouse_append", "land_missing_months",
        "count_missing_passengers", "feed_freshness",
    ]),
    **_jobs_of(rides, [
        "publish_rides", "stream_relay_all_rides", "stream_relay_clean", "stream_parse_rides",
        "stream_rides_by_location", "stream_rides_console", "stream_pickups_per_window",
        "stream_windowed_counts_late_drop", "stream_latest_ride_per_zone", "stream_green_fhv_join",
        "stream_trips_to_count_topic",
    ]),
}
