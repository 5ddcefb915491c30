-- Raw taxi rows per service and what became of them; staged and stored trips come from their models.
WITH raw AS (
    SELECT 'Green' AS service_type, vendorid, lpep_pickup_datetime AS pickup, total_amount FROM green_trips
    UNION ALL
    SELECT 'Yellow', vendorid, tpep_pickup_datetime, total_amount FROM yellow_trips
),
typed AS (
    SELECT service_type, try_cast(trim(vendorid) AS DECIMAL(38, 9)) AS vendor,
           coalesce(pickup >= TIMESTAMP '2019-01-01' AND pickup < TIMESTAMP '2021-01-01', false) AS in_years,
           CAST(total_amount AS DECIMAL(38, 9)) AS amount
    FROM raw
),
judged AS (
    SELECT service_type, amount, CASE WHEN vendor IS NULL OR vendor != floor(vendor) THEN 'invalid_vendor'
                                      WHEN NOT in_years THEN 'outside_years' ELSE 'keyed' END AS outcome
    FROM typed
),
staged AS (
    SELECT 'Green' AS service_type, total_amount AS amount FROM stg_green_trips
    UNION ALL SELECT 'Yellow', total_amount FROM stg_yellow_trips
),
parts AS (
    SELECT service_type, outcome, 1 AS trips, amount FROM judged WHERE outcome != 'keyed'
    UNION ALL SELECT service_type, 'repeated_key', 1, amount FROM judged WHERE outcome = 'keyed'
    UNION ALL SELECT service_type, 'repeated_key', -1, -amount FROM staged
    UNION ALL SELECT service_type, 'unknown_zone', 1, amount FROM staged
    UNION ALL SELECT service_type, 'unknown_zone', -1, -total_amount FROM fact_trips
    UNION ALL SELECT service_type, 'stored', 1, total_amount FROM fact_trips
    UNION ALL
    SELECT s.service_type, o.outcome, 0, 0
    FROM (VALUES ('Green'), ('Yellow')) s(service_type),
         (VALUES ('invalid_vendor'), ('outside_years'), ('repeated_key'), ('unknown_zone'), ('stored')) o(outcome)
)
SELECT service_type, outcome, CAST(sum(trips) AS BIGINT) AS trips, sum(amount) AS total_amount
FROM parts
GROUP BY ALL
