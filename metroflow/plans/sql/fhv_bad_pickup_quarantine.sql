-- Rows the typed table drops, with the reason.
SELECT *, CASE WHEN pickup_datetime IS NULL OR pickup_datetime = '' THEN 'missing' ELSE 'unparseable' END AS reason
FROM fhv_trips
WHERE try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S') IS NULL
