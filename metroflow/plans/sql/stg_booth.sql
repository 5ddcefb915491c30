-- One row per (remote, booth) with its smallest station name.
SELECT md5(unit || '-' || ca) AS booth_id, unit AS remote, ca AS booth_name, min(station) AS station_name
FROM turnstile_readings
GROUP BY unit, ca
