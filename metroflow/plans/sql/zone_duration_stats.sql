SELECT pulocationid,
       count(*) AS trips,
       avg(epoch(date_trunc('second', dropoff_datetime)) - epoch(date_trunc('second', pickup_datetime))) / 60.0 AS avg_minutes,
       max(epoch(date_trunc('second', dropoff_datetime)) - epoch(date_trunc('second', pickup_datetime))) / 60.0 AS max_minutes,
       count(*) FILTER (WHERE dropoff_datetime < pickup_datetime) AS negative_durations
FROM hvfhv_trips
GROUP BY 1
