-- All-time ride count per pickup zone ID that has a zone row, with the zone name.
SELECT p.pickup_location_id, z.zone, count(*) AS count
FROM parsed_rides p JOIN zone_lookup z ON p.pickup_location_id = z.locationid
WHERE p.pickup_location_id IS NOT NULL
GROUP BY 1, 2
