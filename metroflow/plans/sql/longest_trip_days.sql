SELECT CAST(pickup_datetime AS DATE) AS pickup_date,
       max(CAST(epoch(date_trunc('second', dropoff_datetime)) - epoch(date_trunc('second', pickup_datetime)) AS DOUBLE) / 3600.0) AS duration
FROM hvfhv_trips
GROUP BY 1
ORDER BY duration DESC, pickup_date ASC
LIMIT 5
