-- Stations each of the two overlapping loads newly introduced (non-NULL names), by load batch.
WITH first_load AS (
    SELECT DISTINCT station FROM turnstile_readings WHERE date <= '2021-02-28' AND station IS NOT NULL
),
second_load AS (
    SELECT DISTINCT station FROM turnstile_readings WHERE date >= '2021-02-01' AND station IS NOT NULL
)
SELECT CAST(1 AS INTEGER) AS load_batch, md5(station) AS station_id, station AS station_name FROM first_load
UNION ALL
SELECT CAST(2 AS INTEGER), md5(station), station FROM second_load WHERE station NOT IN (SELECT station FROM first_load)
