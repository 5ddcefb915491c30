SELECT pickup_zone, count(*) AS trips,
       CASE WHEN sum(fare_amount) FILTER (WHERE tip_amount IS NOT NULL AND fare_amount IS NOT NULL) != 0
            THEN CAST(sum(tip_amount) FILTER (WHERE tip_amount IS NOT NULL AND fare_amount IS NOT NULL) AS DOUBLE)
               / CAST(sum(fare_amount) FILTER (WHERE tip_amount IS NOT NULL AND fare_amount IS NOT NULL) AS DOUBLE) END AS tip_rate
FROM fact_trips WHERE payment_type = 1 GROUP BY 1
