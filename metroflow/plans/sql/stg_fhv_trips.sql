-- Staged for-hire trips: hashed key from affiliated base and pickup second, fixed card payment.
SELECT
    md5(coalesce(affiliated_base_number, '_null_') || '-' || strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S')) AS tripid,
    int64_field_0 AS ref_id,
    dispatching_base_num,
    affiliated_base_number,
    pickup_datetime,
    dropoff_datetime,
    CAST(round(pulocationid) AS BIGINT) AS pickup_locationid,
    CAST(round(dolocationid) AS BIGINT) AS dropoff_locationid,
    sr_flag AS share_ride,
    CAST(1 AS BIGINT) AS payment_type,
    'Credit card' AS payment_type_description
FROM fhv_typed_table
