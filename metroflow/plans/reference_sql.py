"""Reference SQL for the trip, for-hire, turnstile and report models.

Each model has a DuckDB-dialect ``.sql`` file in ``plans/sql`` that states what
the model returns over the raw tables registered as views under their own
names. A model built on other models is composed by putting its inputs in
front as common table expressions. Tests run these statements in DuckDB and
compare their rows with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Models that other statements read, with the models they read in turn.
DEPENDENCIES: dict[str, tuple[str, ...]] = {
    "fact_trips": ("stg_green_trips", "stg_yellow_trips"),
    "monthly_zone_revenue": ("fact_trips",),
    "stg_fhv_trips": ("fhv_typed_table",),
    "fhv_trip_count": ("fhv_typed_table",),
    "trips_without_locations": ("fhv_typed_table",),
    "distinct_bases": ("fhv_typed_table",),
    "distinct_bases_in_range": ("fhv_typed_table",),
    "fhv_monthly_profile": ("fhv_typed_table",),
    "shared_ride_share_by_base": ("fhv_typed_table",),
    "trip_key_duplicates": ("stg_fhv_trips",),
    "fhv_partitioned_table": ("fhv_typed_table",),
    "dim_booth_all": ("stg_booth", "stg_station"),
    "fact_turnstile": ("stg_turnstile", "stg_station", "dim_booth_all"),
    "station_interval_ridership": ("stg_turnstile",),
    "station_daily_ridership": ("station_interval_ridership",),
    "busiest_stations": ("station_interval_ridership",),
    "dim_station": ("stg_station",),
    "monthly_trips_by_service": ("fact_trips", "stg_fhv_trips"),
    "daily_trip_counts": ("fact_trips",),
    "payment_mix_by_month": ("fact_trips",),
    "borough_flow_matrix": ("fact_trips",),
    "tip_rate_by_zone": ("fact_trips",),
    "payment_type_violations": ("stg_green_trips", "stg_yellow_trips"),
    "fact_fhv_trips": ("stg_fhv_trips",),
    "trip_row_accounting": ("fact_trips",),
    "fhv_partitioned_clustered_table": ("fhv_typed_table",),
    "trip_quality_report": ("stg_green_trips", "stg_yellow_trips", "stg_fhv_trips"),
    "trip_star_monthly_loads": ("stg_green_trips", "stg_yellow_trips", "stg_fhv_trips"),
    "turnstile_quality_report": ("stg_station", "stg_booth", "stg_turnstile", "dim_booth_all", "fact_turnstile"),
}


def statement(name: str) -> str:
    """The bare statement in ``sql/<name>.sql``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def _inputs(name: str, seen: list[str]) -> list[str]:
    for dep in DEPENDENCIES.get(name, ()):
        if dep not in seen:
            _inputs(dep, seen)
            seen.append(dep)
    return seen


def query(name: str) -> str:
    """A self-contained statement for ``name`` over the raw tables."""
    deps = _inputs(name, [])
    if not deps:
        return statement(name)
    ctes = ",\n".join(f"{d} AS (\n{statement(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{statement(name)}\n)"
