-- Readings fact grown over two overlapping loads; a log ID stored by the first load keeps its values.
WITH l1 AS (SELECT * FROM turnstile_readings WHERE date <= '2021-02-28'),
l2 AS (SELECT * FROM turnstile_readings WHERE date >= '2021-02-01'),
staged_1 AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ca, unit, scp, date, time
        ORDER BY station NULLS LAST, linename NULLS LAST, division NULLS LAST, entries NULLS LAST, exits NULLS LAST) AS rn FROM l1)
    WHERE rn = 1
),
staged_2 AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ca, unit, scp, date, time
        ORDER BY station NULLS LAST, linename NULLS LAST, division NULLS LAST, entries NULLS LAST, exits NULLS LAST) AS rn FROM l2)
    WHERE rn = 1
),
booths_1 AS (
    SELECT md5(unit || '-' || ca) AS booth_id, unit AS remote, ca AS booth_name, md5(station_name) AS station_id
    FROM (SELECT unit, ca, min(station) AS station_name FROM l1 GROUP BY unit, ca)
    WHERE station_name IS NOT NULL
),
booths_2 AS (
    SELECT md5(unit || '-' || ca) AS booth_id, unit AS remote, ca AS booth_name, md5(station_name) AS station_id
    FROM (SELECT unit, ca, min(station) AS station_name FROM l2 GROUP BY unit, ca)
    WHERE station_name IS NOT NULL
),
dim_booth_1 AS (SELECT * FROM booths_1),
dim_booth_2 AS (
    SELECT * FROM booths_1
    UNION ALL
    SELECT * FROM booths_2 WHERE booth_id NOT IN (SELECT booth_id FROM booths_1)
),
facts_1 AS (
    SELECT md5(t.ca || t.unit || t.scp || '-' || t.date || ' ' || t.time) AS log_id,
           CASE WHEN t.station IS NOT NULL THEN md5(t.station) END AS station_id, b.booth_id, t.scp,
           t.linename AS line_name, t.division,
           try_strptime(t.date || ' ' || t.time, '%Y-%m-%d %H:%M:%S') AS created_dt,
           CAST(t.entries AS BIGINT) AS entries, CAST(t.exits AS BIGINT) AS exits
    FROM staged_1 t LEFT JOIN dim_booth_1 b ON t.unit = b.remote AND t.ca = b.booth_name
),
facts_2 AS (
    SELECT md5(t.ca || t.unit || t.scp || '-' || t.date || ' ' || t.time) AS log_id,
           CASE WHEN t.station IS NOT NULL THEN md5(t.station) END AS station_id, b.booth_id, t.scp,
           t.linename AS line_name, t.division,
           try_strptime(t.date || ' ' || t.time, '%Y-%m-%d %H:%M:%S') AS created_dt,
           CAST(t.entries AS BIGINT) AS entries, CAST(t.exits AS BIGINT) AS exits
    FROM staged_2 t LEFT JOIN dim_booth_2 b ON t.unit = b.remote AND t.ca = b.booth_name
)
SELECT * FROM facts_1
UNION ALL
SELECT * FROM facts_2 WHERE log_id NOT IN (SELECT log_id FROM facts_1)
