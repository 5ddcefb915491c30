-- Booths of all readings resolved to a station ID by name.
SELECT b.booth_id, b.remote, b.booth_name, s.station_id
FROM stg_booth b JOIN stg_station s ON b.station_name = s.station_name
