SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, payment_type_description,
       count(*) AS trips, sum(total_amount) AS total_amount, sum(tip_amount) AS tip_amount
FROM fact_trips GROUP BY 1, 2, 3
