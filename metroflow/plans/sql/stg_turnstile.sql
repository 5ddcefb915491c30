-- One reading per device and reading time; repeated readings resolved by their other columns.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY ca, unit, scp, date, time
        ORDER BY station NULLS LAST, linename NULLS LAST, division NULLS LAST, entries NULLS LAST, exits NULLS LAST) AS rn
    FROM turnstile_readings
)
SELECT
    md5(ca || unit || scp || '-' || date || ' ' || time) AS log_id,
    ca AS booth, unit AS remote, station, scp, linename AS line_name, division,
    try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') AS created_dt,
    CAST(entries AS BIGINT) AS entries, CAST(exits AS BIGINT) AS exits
FROM ranked
WHERE rn = 1
