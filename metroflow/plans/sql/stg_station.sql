-- One keyed row per distinct station text, NULL included.
SELECT md5(coalesce(station, '_null_')) AS station_id, station AS station_name
FROM (SELECT DISTINCT station FROM turnstile_readings)
