SELECT station, CAST(coalesce(sum(entries_delta), 0) AS BIGINT) AS entries
FROM station_interval_ridership
WHERE station IS NOT NULL
GROUP BY 1
ORDER BY entries DESC, station ASC
LIMIT 10
