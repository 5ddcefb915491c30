-- The fifteen declared checks on the staged trip models: violations and status per check.
WITH checks AS (
SELECT 'stg_green_trips' AS model, 'tripid' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT tripid FROM stg_green_trips WHERE tripid IS NOT NULL GROUP BY tripid HAVING count(*) > 1)) AS violations, 'warn' AS severity
UNION ALL
SELECT 'stg_green_trips', 'tripid', 'not_null', (SELECT count(*) FROM stg_green_trips WHERE tripid IS NULL), 'warn'
UNION ALL
SELECT 'stg_green_trips', 'pickup_locationid', 'relationships', (SELECT count(*) FROM stg_green_trips WHERE pickup_locationid IS NOT NULL AND pickup_locationid NOT IN (SELECT locationid FROM zone_lookup WHERE locationid IS NOT NULL)), 'warn'
UNION ALL
SELECT 'stg_green_trips', 'dropoff_locationid', 'relationships', (SELECT count(*) FROM stg_green_trips WHERE dropoff_locationid IS NOT NULL AND dropoff_locationid NOT IN (SELECT locationid FROM zone_lookup WHERE locationid IS NOT NULL)), 'error'
UNION ALL
SELECT 'stg_green_trips', 'payment_type', 'accepted_values', (SELECT count(DISTINCT payment_type) FROM stg_green_trips WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6)), 'warn'
UNION ALL
SELECT 'stg_yellow_trips' AS model, 'tripid' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT tripid FROM stg_yellow_trips WHERE tripid IS NOT NULL GROUP BY tripid HAVING count(*) > 1)) AS violations, 'warn' AS severity
UNION ALL
SELECT 'stg_yellow_trips', 'tripid', 'not_null', (SELECT count(*) FROM stg_yellow_trips WHERE tripid IS NULL), 'warn'
UNION ALL
SELECT 'stg_yellow_trips', 'pickup_locationid', 'relationships', (SELECT count(*) FROM stg_yellow_trips WHERE pickup_locationid IS NOT NULL AND pickup_locationid NOT IN (SELECT locationid FROM zone_lookup WHERE locationid IS NOT NULL)), 'warn'
UNION ALL
SELECT 'stg_yellow_trips', 'dropoff_locationid', 'relationships', (SELECT count(*) FROM stg_yellow_trips WHERE dropoff_locationid IS NOT NULL AND dropoff_locationid NOT IN (SELECT locationid FROM zone_lookup WHERE locationid IS NOT NULL)), 'warn'
UNION ALL
SELECT 'stg_yellow_trips', 'payment_type', 'accepted_values', (SELECT count(DISTINCT payment_type) FROM stg_yellow_trips WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6)), 'warn'
UNION ALL
SELECT 'stg_fhv_trips' AS model, 'tripid' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT tripid FROM stg_fhv_trips WHERE tripid IS NOT NULL GROUP BY tripid HAVING count(*) > 1)) AS violations, 'warn' AS severity
UNION ALL
SELECT 'stg_fhv_trips', 'tripid', 'not_null', (SELECT count(*) FROM stg_fhv_trips WHERE tripid IS NULL), 'warn'
UNION ALL
SELECT 'stg_fhv_trips', 'pickup_locationid', 'relationships', (SELECT count(*) FROM stg_fhv_trips WHERE pickup_locationid IS NOT NULL AND pickup_locationid NOT IN (SELECT locationid FROM zone_lookup WHERE locationid IS NOT NULL)), 'warn'
UNION ALL
SELECT 'stg_fhv_trips', 'dropoff_locationid', 'relationships', (SELECT count(*) FROM stg_fhv_trips WHERE dropoff_locationid IS NOT NULL AND dropoff_locationid NOT IN (SELECT locationid FROM zone_lookup WHERE locationid IS NOT NULL)), 'error'
UNION ALL
SELECT 'stg_fhv_trips', 'payment_type', 'accepted_values', (SELECT count(DISTINCT payment_type) FROM stg_fhv_trips WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6)), 'warn'
)
SELECT model, column_name, check_name, CAST(violations AS BIGINT) AS violations,
       CASE WHEN violations = 0 THEN 'pass' ELSE severity END AS status
FROM checks
