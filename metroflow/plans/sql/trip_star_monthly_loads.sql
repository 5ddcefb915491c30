-- The fifteen trip checks after every monthly load, over all trips picked up until then.
WITH staged AS (
    SELECT 'stg_green_trips' AS model, date_trunc('month', pickup_datetime)::DATE AS pickup_month, tripid, pickup_locationid, dropoff_locationid, payment_type FROM stg_green_trips
    UNION ALL
    SELECT 'stg_yellow_trips', date_trunc('month', pickup_datetime)::DATE, tripid, pickup_locationid, dropoff_locationid, payment_type FROM stg_yellow_trips
    UNION ALL
    SELECT 'stg_fhv_trips', date_trunc('month', pickup_datetime)::DATE, tripid, pickup_locationid, dropoff_locationid, payment_type FROM stg_fhv_trips
),
loads AS (SELECT DISTINCT pickup_month AS load_month FROM staged),
models AS (SELECT DISTINCT model FROM staged),
so_far AS (SELECT load_month, s.* FROM loads JOIN staged s ON pickup_month <= load_month),
repeated AS (
    SELECT load_month, model, count(*) AS n
    FROM (SELECT load_month, model FROM so_far WHERE tripid IS NOT NULL GROUP BY load_month, model, tripid HAVING count(*) > 1)
    GROUP BY load_month, model
),
counted AS (
    SELECT load_month, model,
           count(*) FILTER (tripid IS NULL) AS keyless,
           count(*) FILTER (pickup_locationid NOT IN (SELECT locationid FROM zone_lookup)) AS lost_pickups,
           count(*) FILTER (dropoff_locationid NOT IN (SELECT locationid FROM zone_lookup)) AS lost_dropoffs,
           count(DISTINCT payment_type) FILTER (payment_type NOT IN (1, 2, 3, 4, 5, 6)) AS odd_payments
    FROM so_far GROUP BY load_month, model
),
report AS (
    SELECT load_month, model,
           unnest([
               {'c': 'tripid', 'k': 'unique', 'v': repeated.n, 's': 'warn'},
               {'c': 'tripid', 'k': 'not_null', 'v': keyless, 's': 'warn'},
               {'c': 'pickup_locationid', 'k': 'relationships', 'v': lost_pickups, 's': 'warn'},
               {'c': 'dropoff_locationid', 'k': 'relationships', 'v': lost_dropoffs, 's': if(model = 'stg_yellow_trips', 'warn', 'error')},
               {'c': 'payment_type', 'k': 'accepted_values', 'v': odd_payments, 's': 'warn'}
           ]) AS found
    FROM loads CROSS JOIN models LEFT JOIN counted USING (load_month, model) LEFT JOIN repeated USING (load_month, model)
)
SELECT load_month, model, found.c AS column_name, found.k AS check_name, coalesce(found.v, 0)::BIGINT AS violations,
       if(coalesce(found.v, 0) = 0, 'pass', found.s) AS status
FROM report
