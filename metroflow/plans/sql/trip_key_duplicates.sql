SELECT tripid, count(*) AS occurrences FROM stg_fhv_trips GROUP BY 1 HAVING count(*) > 1
