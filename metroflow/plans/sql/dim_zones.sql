SELECT CAST(locationid AS BIGINT) AS locationid, borough, zone, replace(service_zone, 'Boro Zone', 'Green Zone') AS service_zone
FROM zone_lookup
