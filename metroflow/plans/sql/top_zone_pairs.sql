SELECT pu.zone || ' / ' || d.zone AS pu_do_pair, count(*) AS count
FROM hvfhv_trips t
LEFT JOIN zone_lookup pu ON t.pulocationid = pu.locationid
LEFT JOIN zone_lookup d ON t.dolocationid = d.locationid
GROUP BY 1
ORDER BY count DESC, pu_do_pair ASC NULLS LAST
LIMIT 5
