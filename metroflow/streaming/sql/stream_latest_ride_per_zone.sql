-- Latest message per key text; a NULL value deletes the key.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY decode(key)
        ORDER BY "timestamp" DESC, "offset" DESC, topic DESC, "partition" DESC) AS rn
    FROM ride_messages
    WHERE key IS NOT NULL
),
latest AS (
    SELECT decode(key) AS key_text, topic, "offset", decode(value) AS v FROM ranked WHERE rn = 1 AND value IS NOT NULL
),
j0 AS (SELECT *, coalesce(json_valid(v) AND json_type(CASE WHEN json_valid(v) THEN v END) = 'OBJECT', false) AS ok FROM latest),
j AS (SELECT *, CASE WHEN ok THEN v END AS vj FROM j0)
SELECT
    CASE WHEN try_cast(trim(key_text) AS DECIMAL(38, 9)) = floor(try_cast(trim(key_text) AS DECIMAL(38, 9)))
         THEN CAST(try_cast(trim(key_text) AS DECIMAL(38, 9)) AS BIGINT) END AS location_id,
    topic, "offset",
    CASE WHEN ok THEN try_strptime(json_extract_string(vj, '$.pickup_datetime'), '%Y-%m-%d %H:%M:%S') END AS pickup_datetime,
    CASE WHEN ok AND try_cast(json_extract_string(vj, '$.dropoff_location_id') AS DOUBLE) = floor(try_cast(json_extract_string(vj, '$.dropoff_location_id') AS DOUBLE))
         THEN CAST(try_cast(json_extract_string(vj, '$.dropoff_location_id') AS DOUBLE) AS BIGINT) END AS dropoff_location_id
FROM j
