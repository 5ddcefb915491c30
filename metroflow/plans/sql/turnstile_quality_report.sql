-- The twenty-one declared checks on the turnstile models, all readings as one load; all warn.
WITH checks AS (
SELECT 'stg_station' AS model, 'station_id' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT station_id FROM stg_station WHERE station_id IS NOT NULL GROUP BY station_id HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'stg_station', 'station_id', 'not_null', (SELECT count(*) FROM stg_station WHERE station_id IS NULL)
UNION ALL
SELECT 'dim_station' AS model, 'station_id' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT station_id FROM stg_station WHERE station_id IS NOT NULL GROUP BY station_id HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'dim_station', 'station_id', 'not_null', (SELECT count(*) FROM stg_station WHERE station_id IS NULL)
UNION ALL
SELECT 'stg_booth' AS model, 'booth_id' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT booth_id FROM stg_booth WHERE booth_id IS NOT NULL GROUP BY booth_id HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'stg_booth', 'booth_id', 'not_null', (SELECT count(*) FROM stg_booth WHERE booth_id IS NULL)
UNION ALL
SELECT 'dim_booth' AS model, 'booth_id' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT booth_id FROM dim_booth_all WHERE booth_id IS NOT NULL GROUP BY booth_id HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'dim_booth', 'booth_id', 'not_null', (SELECT count(*) FROM dim_booth_all WHERE booth_id IS NULL)
UNION ALL
SELECT 'stg_turnstile' AS model, 'log_id' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT log_id FROM stg_turnstile WHERE log_id IS NOT NULL GROUP BY log_id HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'stg_turnstile', 'log_id', 'not_null', (SELECT count(*) FROM stg_turnstile WHERE log_id IS NULL)
UNION ALL
SELECT 'fact_turnstile' AS model, 'log_id' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT log_id FROM fact_turnstile WHERE log_id IS NOT NULL GROUP BY log_id HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'fact_turnstile', 'log_id', 'not_null', (SELECT count(*) FROM fact_turnstile WHERE log_id IS NULL)
UNION ALL
SELECT 'dim_station', 'station_name', 'not_null', (SELECT count(*) FROM stg_station WHERE station_name IS NULL)
UNION ALL
SELECT 'dim_booth', 'remote', 'not_null', (SELECT count(*) FROM dim_booth_all WHERE remote IS NULL)
UNION ALL
SELECT 'dim_booth', 'booth_name', 'not_null', (SELECT count(*) FROM dim_booth_all WHERE booth_name IS NULL)
UNION ALL
SELECT 'dim_booth', 'station_id', 'not_null', (SELECT count(*) FROM dim_booth_all WHERE station_id IS NULL)
UNION ALL
SELECT 'fact_turnstile', 'created_dt', 'not_null', (SELECT count(*) FROM fact_turnstile WHERE created_dt IS NULL)
UNION ALL
SELECT 'fact_turnstile', 'entries', 'not_null', (SELECT count(*) FROM fact_turnstile WHERE entries IS NULL)
UNION ALL
SELECT 'fact_turnstile', 'exits', 'not_null', (SELECT count(*) FROM fact_turnstile WHERE exits IS NULL)
UNION ALL
SELECT 'fact_turnstile', 'booth_id', 'relationships', (SELECT count(*) FROM fact_turnstile WHERE booth_id IS NOT NULL AND booth_id NOT IN (SELECT booth_id FROM dim_booth_all WHERE booth_id IS NOT NULL))
UNION ALL
SELECT 'fact_turnstile', 'station_id', 'relationships', (SELECT count(*) FROM fact_turnstile WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT station_id FROM stg_station WHERE station_id IS NOT NULL))
)
SELECT model, column_name, check_name, CAST(violations AS BIGINT) AS violations,
       CASE WHEN violations = 0 THEN 'pass' ELSE 'warn' END AS status
FROM checks
