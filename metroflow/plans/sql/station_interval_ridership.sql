WITH d AS (
    SELECT booth, remote, scp, station, created_dt,
           entries - lag(entries) OVER w AS e, exits - lag(exits) OVER w AS x
    FROM stg_turnstile
    WINDOW w AS (PARTITION BY booth, remote, scp ORDER BY created_dt NULLS FIRST)
)
SELECT booth, remote, scp, station, created_dt,
       CASE WHEN e >= 0 THEN e END AS entries_delta, CASE WHEN x >= 0 THEN x END AS exits_delta
FROM d
