-- Ride messages parsed from UTF-8 JSON; values that are not JSON objects are flagged.
WITH m AS (
    SELECT topic, "partition", "offset", decode(key) AS key_text, decode(value) AS v
    FROM ride_messages
    WHERE topic IN ('rides_green', 'rides_fhv') AND value IS NOT NULL
),
j AS (
    SELECT *, coalesce(json_valid(v) AND json_type(CASE WHEN json_valid(v) THEN v END) = 'OBJECT', false) AS ok FROM m
),
jv AS (
    SELECT *, CASE WHEN ok THEN v END AS vj FROM j
),
f AS (
    SELECT *,
        CASE WHEN ok THEN try_cast(json_extract_string(vj, '$.pickup_location_id') AS DOUBLE) END AS pu,
        CASE WHEN ok THEN try_cast(json_extract_string(vj, '$.dropoff_location_id') AS DOUBLE) END AS dof
    FROM jv
)
SELECT topic, "partition", "offset", key_text AS key,
    CASE WHEN pu = floor(pu) THEN CAST(pu AS BIGINT) END AS pickup_location_id,
    CASE WHEN dof = floor(dof) THEN CAST(dof AS BIGINT) END AS dropoff_location_id,
    CASE WHEN ok THEN try_strptime(json_extract_string(vj, '$.pickup_datetime'), '%Y-%m-%d %H:%M:%S') END AS pickup_datetime,
    CASE WHEN ok THEN try_strptime(json_extract_string(vj, '$.dropoff_datetime'), '%Y-%m-%d %H:%M:%S') END AS dropoff_datetime,
    CASE WHEN ok THEN json_extract_string(vj, '$.source') END AS source,
    CASE WHEN ok THEN NULL ELSE v END AS corrupt_record
FROM f
