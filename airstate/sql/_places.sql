-- Distinct observations with a time, an address and a position on the globe.
SELECT DISTINCT id, captured_at, hex, p_lat AS lat, p_lon AS lon, r_altitude AS feet
FROM ${fragment:records}
WHERE captured_at IS NOT NULL AND hex <> '' AND p_lat BETWEEN -90 AND 90 AND p_lon BETWEEN -180 AND 180
