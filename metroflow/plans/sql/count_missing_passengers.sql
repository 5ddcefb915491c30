SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS month, count(*) AS trips,
       count(*) FILTER (WHERE passenger_count IS NULL OR isnan(passenger_count)) AS missing_passenger_count
FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2019-02-01' AND tpep_pickup_datetime < TIMESTAMP '2019-04-01'
GROUP BY 1
