SELECT service_type, payment_type, count(*) AS trips
FROM (
    SELECT 'Green' AS service_type, payment_type FROM stg_green_trips
    UNION ALL SELECT 'Yellow', payment_type FROM stg_yellow_trips
)
WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6)
GROUP BY 1, 2
