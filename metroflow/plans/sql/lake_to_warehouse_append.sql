SELECT * FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2019-02-01' AND tpep_pickup_datetime < TIMESTAMP '2019-04-01'
