-- Booth dimension after two overlapping loads: each load resolves its booths against the
-- stations stored after it; the second load adds only booths the first did not store.
WITH l1 AS (SELECT * FROM turnstile_readings WHERE date <= '2021-02-28'),
l2 AS (SELECT * FROM turnstile_readings WHERE date >= '2021-02-01'),
stations_1 AS (SELECT DISTINCT station FROM l1),
stations_2 AS (SELECT DISTINCT station FROM turnstile_readings),
booths_1 AS (
    SELECT md5(b.unit || '-' || b.ca) AS booth_id, b.unit AS remote, b.ca AS booth_name, md5(b.station_name) AS station_id
    FROM (SELECT unit, ca, min(station) AS station_name FROM l1 GROUP BY unit, ca) b
    WHERE b.station_name IN (SELECT station FROM stations_1 WHERE station IS NOT NULL)
),
booths_2 AS (
    SELECT md5(b.unit || '-' || b.ca) AS booth_id, b.unit AS remote, b.ca AS booth_name, md5(b.station_name) AS station_id
    FROM (SELECT unit, ca, min(station) AS station_name FROM l2 GROUP BY unit, ca) b
    WHERE b.station_name IN (SELECT station FROM stations_2 WHERE station IS NOT NULL)
)
SELECT * FROM booths_1
UNION ALL
SELECT * FROM booths_2 WHERE booth_id NOT IN (SELECT booth_id FROM booths_1)
