-- Messages with both a key and a value, bytes unchanged, in the merged topic.
SELECT 'rides_all' AS topic, key, value FROM ride_messages
WHERE topic IN ('rides_green', 'rides_fhv') AND key IS NOT NULL AND value IS NOT NULL
