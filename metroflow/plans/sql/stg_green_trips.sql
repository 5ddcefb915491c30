-- Staged green trips: valid whole-number vendors, pickups in 2019-2020, one row per
-- (vendor, pickup second) chosen by all raw columns ascending with NULLs last.
WITH typed AS (
    SELECT *, try_cast(trim(vendorid) AS DECIMAL(38, 9)) AS vendor_number
    FROM green_trips
    WHERE lpep_pickup_datetime >= TIMESTAMP '2019-01-01' AND lpep_pickup_datetime < TIMESTAMP '2021-01-01'
),
valid AS (
    SELECT *, CAST(vendor_number AS BIGINT) AS vendor, strftime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS pickup_text
    FROM typed
    WHERE vendor_number IS NOT NULL AND vendor_number = floor(vendor_number)
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY vendor, pickup_text
        ORDER BY vendorid NULLS LAST, lpep_pickup_datetime NULLS LAST, lpep_dropoff_datetime NULLS LAST,
                 store_and_fwd_flag NULLS LAST, ratecodeid NULLS LAST, pulocationid NULLS LAST, dolocationid NULLS LAST,
                 passenger_count NULLS LAST, trip_distance NULLS LAST, fare_amount NULLS LAST, extra NULLS LAST,
                 mta_tax NULLS LAST, tip_amount NULLS LAST, tolls_amount NULLS LAST, ehail_fee NULLS LAST,
                 improvement_surcharge NULLS LAST, total_amount NULLS LAST, payment_type NULLS LAST,
                 trip_type NULLS LAST, congestion_surcharge NULLS LAST) AS rn
    FROM valid
)
SELECT
    md5(CAST(vendor AS VARCHAR) || '-' || pickup_text) AS tripid,
    vendor AS vendorid,
    CAST(round(ratecodeid) AS BIGINT) AS ratecodeid,
    CAST(pulocationid AS BIGINT) AS pickup_locationid,
    CAST(dolocationid AS BIGINT) AS dropoff_locationid,
    lpep_pickup_datetime AS pickup_datetime,
    lpep_dropoff_datetime AS dropoff_datetime,
    store_and_fwd_flag,
    CAST(round(passenger_count) AS BIGINT) AS passenger_count,
    CAST(trip_distance AS DECIMAL(38, 9)) AS trip_distance,
    CAST(round(trip_type) AS BIGINT) AS trip_type,
    CAST(fare_amount AS DECIMAL(38, 9)) AS fare_amount,
    CAST(extra AS DECIMAL(38, 9)) AS extra,
    CAST(mta_tax AS DECIMAL(38, 9)) AS mta_tax,
    CAST(tip_amount AS DECIMAL(38, 9)) AS tip_amount,
    CAST(tolls_amount AS DECIMAL(38, 9)) AS tolls_amount,
    CAST(ehail_fee AS DECIMAL(38, 9)) AS ehail_fee,
    CAST(improvement_surcharge AS DECIMAL(38, 9)) AS improvement_surcharge,
    CAST(total_amount AS DECIMAL(38, 9)) AS total_amount,
    CAST(round(payment_type) AS BIGINT) AS payment_type,
    CASE CAST(round(payment_type) AS BIGINT)
        WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
        WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' END AS payment_type_description,
    CAST(congestion_surcharge AS DECIMAL(38, 9)) AS congestion_surcharge
FROM ranked
WHERE rn = 1
