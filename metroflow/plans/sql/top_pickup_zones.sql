SELECT z.zone AS zone, count(*) AS total
FROM hvfhv_trips t
JOIN zone_lookup z ON t.pulocationid = z.locationid
GROUP BY 1
ORDER BY total DESC, zone ASC NULLS LAST
LIMIT 5
