SELECT service_type, pickup_borough, dropoff_borough, count(*) AS trips, sum(total_amount) AS total_amount
FROM fact_trips GROUP BY 1, 2, 3
