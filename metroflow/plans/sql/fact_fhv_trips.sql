SELECT * FROM stg_fhv_trips
