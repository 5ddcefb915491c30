SELECT dispatching_base_num, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       count(DISTINCT pulocationid) AS pickup_zones, count(*) FILTER (WHERE sr_flag = 'Y') AS shared
FROM hvfhv_trips
GROUP BY 1, 2
