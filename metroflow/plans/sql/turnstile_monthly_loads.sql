-- One insert-only load per month of the date text: stations, booths and readings each load adds.
-- A station (NULL included) is added in the first month it appears; a booth in the first month
-- its readings name a station; a reading in the month of its date.
WITH r AS (SELECT *, CAST(substr(date, 1, 7) || '-01' AS DATE) AS load_month FROM turnstile_readings),
months AS (SELECT DISTINCT load_month FROM r),
station_first AS (SELECT station, min(load_month) AS m FROM r GROUP BY station),
booth_month AS (SELECT unit, ca, load_month, min(station) AS station_name FROM r GROUP BY unit, ca, load_month),
booth_first AS (SELECT unit, ca, min(load_month) AS m FROM booth_month WHERE station_name IS NOT NULL GROUP BY unit, ca),
reading_first AS (
    SELECT log_id, min(load_month) AS m FROM (
        SELECT md5(ca || unit || scp || '-' || date || ' ' || time) AS log_id, load_month FROM r
    ) GROUP BY log_id
)
SELECT months.load_month,
       (SELECT count(*) FROM station_first s WHERE s.m = months.load_month) AS new_stations,
       (SELECT count(*) FROM booth_first b WHERE b.m = months.load_month) AS new_booths,
       (SELECT count(*) FROM reading_first f WHERE f.m = months.load_month) AS new_readings
FROM months
