-- Typed for-hire trips: rows with a valid pickup time; both datetimes parsed.
SELECT
    CAST(int64_field_0 AS BIGINT) AS int64_field_0,
    dispatching_base_num,
    try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S') AS pickup_datetime,
    try_strptime(dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS dropoff_datetime,
    CAST(pulocationid AS DOUBLE) AS pulocationid,
    CAST(dolocationid AS DOUBLE) AS dolocationid,
    CAST(sr_flag AS DOUBLE) AS sr_flag,
    affiliated_base_number
FROM fhv_trips
WHERE try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL
