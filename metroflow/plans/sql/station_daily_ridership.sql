SELECT station, CAST(created_dt AS DATE) AS reading_date,
       CAST(sum(entries_delta) AS BIGINT) AS entries, CAST(sum(exits_delta) AS BIGINT) AS exits
FROM station_interval_ridership
GROUP BY 1, 2
