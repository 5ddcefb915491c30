SELECT count(*) AS trips FROM hvfhv_trips
WHERE pickup_datetime >= TIMESTAMP '2021-06-15' AND pickup_datetime < TIMESTAMP '2021-06-16'
