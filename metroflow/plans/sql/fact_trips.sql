-- Trip facts: both staged feeds, kept when both ends match a zone outside the Unknown borough.
WITH trips AS (
    SELECT *, 'Green' AS service_type FROM stg_green_trips
    UNION ALL
    SELECT *, 'Yellow' AS service_type FROM stg_yellow_trips
),
known AS (
    SELECT CAST(locationid AS BIGINT) AS locationid, borough, zone FROM zone_lookup WHERE borough != 'Unknown'
)
SELECT t.tripid, t.vendorid, t.service_type, t.ratecodeid,
       t.pickup_locationid, pu.borough AS pickup_borough, pu.zone AS pickup_zone,
       t.dropoff_locationid, d.borough AS dropoff_borough, d.zone AS dropoff_zone,
       t.pickup_datetime, t.dropoff_datetime, t.store_and_fwd_flag, t.passenger_count, t.trip_distance,
       t.trip_type, t.fare_amount, t.extra, t.mta_tax, t.tip_amount, t.tolls_amount, t.ehail_fee,
       t.improvement_surcharge, t.total_amount, t.payment_type, t.payment_type_description, t.congestion_surcharge
FROM trips t
JOIN known pu ON t.pickup_locationid = pu.locationid
JOIN known d ON t.dropoff_locationid = d.locationid
