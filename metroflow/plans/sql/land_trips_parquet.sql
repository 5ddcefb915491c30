SELECT * FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2020-01-01' AND lpep_pickup_datetime < TIMESTAMP '2020-02-01'
