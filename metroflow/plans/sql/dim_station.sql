-- After both loads the station dimension holds every distinct station text.
SELECT * FROM stg_station
