SELECT dispatching_base_num, count(*) AS count
FROM hvfhv_trips
GROUP BY 1
ORDER BY count DESC, dispatching_base_num ASC NULLS LAST
LIMIT 5
