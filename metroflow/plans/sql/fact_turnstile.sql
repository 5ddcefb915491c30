-- Readings with station and booth IDs; unmatched readings keep NULL IDs.
SELECT t.log_id, s.station_id, b.booth_id, t.scp, t.line_name, t.division, t.created_dt, t.entries, t.exits
FROM stg_turnstile t
LEFT JOIN stg_station s ON t.station = s.station_name
LEFT JOIN dim_booth_all b ON t.remote = b.remote AND t.booth = b.booth_name
