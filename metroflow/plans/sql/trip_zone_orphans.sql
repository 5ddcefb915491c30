WITH ends AS (
    SELECT 'Green' AS service_type, 'pickup' AS trip_end, CAST(pulocationid AS BIGINT) AS locationid FROM green_trips
    UNION ALL SELECT 'Green', 'dropoff', CAST(dolocationid AS BIGINT) FROM green_trips
    UNION ALL SELECT 'Yellow', 'pickup', CAST(pulocationid AS BIGINT) FROM yellow_trips
    UNION ALL SELECT 'Yellow', 'dropoff', CAST(dolocationid AS BIGINT) FROM yellow_trips
)
SELECT service_type, trip_end, locationid, count(*) AS trips
FROM ends
WHERE locationid IS NOT NULL AND locationid NOT IN (SELECT locationid FROM zone_lookup WHERE locationid IS NOT NULL)
GROUP BY 1, 2, 3
