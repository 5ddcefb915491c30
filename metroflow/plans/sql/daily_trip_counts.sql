SELECT service_type, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips, sum(total_amount) AS total_amount
FROM fact_trips GROUP BY 1, 2
