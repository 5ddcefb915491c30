SELECT
    CAST(date_trunc('month', pickup_datetime) AS DATE) AS month,
    count(*) AS trips,
    count(*) FILTER (WHERE pulocationid IS NULL) AS missing_pickup_location,
    count(*) FILTER (WHERE dolocationid IS NULL) AS missing_dropoff_location,
    count(*) FILTER (WHERE sr_flag = 1) AS shared,
    count(DISTINCT dispatching_base_num) AS dispatch_bases,
    count(DISTINCT affiliated_base_number) AS affiliated_bases
FROM fhv_typed_table
GROUP BY 1
