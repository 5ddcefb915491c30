-- Trips per service and pickup month over both fact tables.
SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, count(*) AS trips
FROM (
    SELECT service_type, pickup_datetime FROM fact_trips
    UNION ALL
    SELECT 'FHV' AS service_type, pickup_datetime FROM stg_fhv_trips
)
GROUP BY 1, 2
