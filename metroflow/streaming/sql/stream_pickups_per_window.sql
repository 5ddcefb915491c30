-- Rides per pickup zone in one-hour tumbling windows of pickup time.
SELECT date_trunc('hour', pickup_datetime) AS window_start,
       date_trunc('hour', pickup_datetime) + INTERVAL 1 HOUR AS window_end,
       pickup_location_id, count(*) AS rides
FROM parsed_rides
WHERE pickup_location_id IS NOT NULL AND pickup_datetime IS NOT NULL
GROUP BY 1, 2, 3
