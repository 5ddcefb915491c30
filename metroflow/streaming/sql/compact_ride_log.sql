-- The last hour of the log and, before it, the last message per topic and key unless it deletes the key.
WITH ranked AS (
    SELECT *, max(timestamp) OVER () AS as_of,
           row_number() OVER (PARTITION BY topic, key ORDER BY timestamp DESC, "offset" DESC, partition DESC) AS rn
    FROM ride_messages
)
SELECT topic, partition, "offset", timestamp, key, value
FROM ranked
WHERE timestamp > as_of - INTERVAL 1 HOUR OR (rn = 1 AND key IS NOT NULL AND value IS NOT NULL)
