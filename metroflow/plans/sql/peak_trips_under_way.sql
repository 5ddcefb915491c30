-- Trips under way per base just after every second at which one starts or ends, and at each midnight.
WITH trips AS (
    SELECT dispatching_base_num AS base, pickup_datetime AS b, dropoff_datetime AS e FROM hvfhv_trips WHERE dropoff_datetime > pickup_datetime
),
moments AS (
    SELECT DISTINCT base, b AS instant FROM trips
    UNION SELECT DISTINCT base, date_trunc('day', b) FROM trips
),
steps AS (
    SELECT base, b AS instant, 1 AS step FROM trips UNION ALL SELECT base, e, -1 FROM trips
    UNION ALL SELECT base, instant, 0 FROM moments
),
seconds AS (SELECT base, instant, sum(step) AS step FROM steps GROUP BY ALL),
running AS (SELECT base, instant, sum(step) OVER (PARTITION BY base ORDER BY instant) AS under_way FROM seconds),
ranked AS (
    SELECT base, CAST(instant AS DATE) AS day, under_way, instant,
           row_number() OVER (PARTITION BY base, CAST(instant AS DATE) ORDER BY under_way DESC, instant) AS rn
    FROM running
)
SELECT base AS dispatching_base_num, day, CAST(under_way AS BIGINT) AS peak_trips, instant AS peak_at
FROM ranked
WHERE rn = 1 AND (base, day) IN (SELECT (base, CAST(b AS DATE)) FROM trips)
