SELECT pulocationid, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trips
FROM hvfhv_trips
GROUP BY 1, 2
