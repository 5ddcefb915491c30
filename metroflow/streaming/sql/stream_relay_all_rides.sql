-- Every message of the two ride topics, bytes unchanged, in the merged topic.
SELECT 'rides_all' AS topic, key, value FROM ride_messages WHERE topic IN ('rides_green', 'rides_fhv')
