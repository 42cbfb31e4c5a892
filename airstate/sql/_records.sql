-- Every distinct observation with its twelve fields resolved from the
-- column or the snapshot JSON (r_*), and its exported hex, flight, desc and
-- position (p_lat, p_lon; both null unless both resolve).
WITH ws AS (
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31)
      || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195)
      || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202)
      || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w
),
src AS (SELECT DISTINCT * FROM adsb_snapshots),
parsed AS (
  SELECT *, CASE WHEN json_valid(snapshot) THEN snapshot END AS snap FROM src
),
keys AS (
  SELECT *,
    json_extract(snap, '$.icao') AS j_icao, json_extract(snap, '$.callsign') AS j_callsign,
    json_extract(snap, '$.registration') AS j_registration, json_extract(snap, '$.type_code') AS j_type_code,
    json_extract(snap, '$.type_desc') AS j_type_desc, json_extract(snap, '$.squawk') AS j_squawk,
    json_extract(snap, '$.altitude') AS j_altitude, json_extract(snap, '$.speed') AS j_speed,
    json_extract(snap, '$.heading') AS j_heading, json_extract(snap, '$.vertical_rate') AS j_vertical_rate,
    json_extract(snap, '$.lat') AS j_lat, json_extract(snap, '$.lon') AS j_lon
  FROM parsed
),
texts AS (
  SELECT *,
    CASE WHEN icao IS NOT NULL AND icao <> '' THEN icao
         WHEN json_type(j_icao) = 'VARCHAR' THEN nullif(json_extract_string(j_icao, '$'), '')
         WHEN json_type(j_icao) = 'BOOLEAN' THEN CASE WHEN CAST(j_icao AS VARCHAR) = 'true' THEN 'true' END
         WHEN json_type(j_icao) IN ('ARRAY', 'OBJECT') THEN CASE WHEN CAST(j_icao AS VARCHAR) NOT IN ('[]', '{}') THEN CAST(j_icao AS VARCHAR) END
         WHEN json_type(j_icao) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CASE WHEN CAST(j_icao AS DOUBLE) <> 0 THEN CAST(j_icao AS VARCHAR) END
    END AS r_icao,
    CASE WHEN callsign IS NOT NULL AND callsign <> '' THEN callsign
         WHEN json_type(j_callsign) = 'VARCHAR' THEN nullif(json_extract_string(j_callsign, '$'), '')
         WHEN json_type(j_callsign) = 'BOOLEAN' THEN CASE WHEN CAST(j_callsign AS VARCHAR) = 'true' THEN 'true' END
         WHEN json_type(j_callsign) IN ('ARRAY', 'OBJECT') THEN CASE WHEN CAST(j_callsign AS VARCHAR) NOT IN ('[]', '{}') THEN CAST(j_callsign AS VARCHAR) END
         WHEN json_type(j_callsign) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CASE WHEN CAST(j_callsign AS DOUBLE) <> 0 THEN CAST(j_callsign AS VARCHAR) END
    END AS r_callsign,
    CASE WHEN registration IS NOT NULL AND registration <> '' THEN registration
         WHEN json_type(j_registration) = 'VARCHAR' THEN nullif(json_extract_string(j_registration, '$'), '')
         WHEN json_type(j_registration) = 'BOOLEAN' THEN CASE WHEN CAST(j_registration AS VARCHAR) = 'true' THEN 'true' END
         WHEN json_type(j_registration) IN ('ARRAY', 'OBJECT') THEN CASE WHEN CAST(j_registration AS VARCHAR) NOT IN ('[]', '{}') THEN CAST(j_registration AS VARCHAR) END
         WHEN json_type(j_registration) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CASE WHEN CAST(j_registration AS DOUBLE) <> 0 THEN CAST(j_registration AS VARCHAR) END
    END AS r_registration,
    CASE WHEN type_code IS NOT NULL AND type_code <> '' THEN type_code
         WHEN json_type(j_type_code) = 'VARCHAR' THEN nullif(json_extract_string(j_type_code, '$'), '')
         WHEN json_type(j_type_code) = 'BOOLEAN' THEN CASE WHEN CAST(j_type_code AS VARCHAR) = 'true' THEN 'true' END
         WHEN json_type(j_type_code) IN ('ARRAY', 'OBJECT') THEN CASE WHEN CAST(j_type_code AS VARCHAR) NOT IN ('[]', '{}') THEN CAST(j_type_code AS VARCHAR) END
         WHEN json_type(j_type_code) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CASE WHEN CAST(j_type_code AS DOUBLE) <> 0 THEN CAST(j_type_code AS VARCHAR) END
    END AS r_type_code,
    CASE WHEN type_desc IS NOT NULL AND type_desc <> '' THEN type_desc
         WHEN json_type(j_type_desc) = 'VARCHAR' THEN nullif(json_extract_string(j_type_desc, '$'), '')
         WHEN json_type(j_type_desc) = 'BOOLEAN' THEN CASE WHEN CAST(j_type_desc AS VARCHAR) = 'true' THEN 'true' END
         WHEN json_type(j_type_desc) IN ('ARRAY', 'OBJECT') THEN CASE WHEN CAST(j_type_desc AS VARCHAR) NOT IN ('[]', '{}') THEN CAST(j_type_desc AS VARCHAR) END
         WHEN json_type(j_type_desc) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CASE WHEN CAST(j_type_desc AS DOUBLE) <> 0 THEN CAST(j_type_desc AS VARCHAR) END
    END AS r_type_desc,
    CASE WHEN squawk IS NOT NULL AND squawk <> '' THEN squawk
         WHEN json_type(j_squawk) = 'VARCHAR' THEN nullif(json_extract_string(j_squawk, '$'), '')
         WHEN json_type(j_squawk) = 'BOOLEAN' THEN CASE WHEN CAST(j_squawk AS VARCHAR) = 'true' THEN 'true' END
         WHEN json_type(j_squawk) IN ('ARRAY', 'OBJECT') THEN CASE WHEN CAST(j_squawk AS VARCHAR) NOT IN ('[]', '{}') THEN CAST(j_squawk AS VARCHAR) END
         WHEN json_type(j_squawk) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CASE WHEN CAST(j_squawk AS DOUBLE) <> 0 THEN CAST(j_squawk AS VARCHAR) END
    END AS r_squawk,
    coalesce(CAST(altitude AS DOUBLE), CASE WHEN json_type(j_altitude) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(j_altitude AS DOUBLE) END) AS r_altitude,
    coalesce(CAST(speed AS DOUBLE), CASE WHEN json_type(j_speed) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(j_speed AS DOUBLE) END) AS r_speed,
    coalesce(CAST(heading AS DOUBLE), CASE WHEN json_type(j_heading) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(j_heading AS DOUBLE) END) AS r_heading,
    coalesce(CAST(vertical_rate AS DOUBLE), CASE WHEN json_type(j_vertical_rate) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(j_vertical_rate AS DOUBLE) END) AS r_vertical_rate,
    coalesce(lat, CASE WHEN json_type(j_lat) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(j_lat AS DOUBLE)
                       WHEN json_type(j_lat) = 'VARCHAR' AND regexp_full_match(json_extract_string(j_lat, '$'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                       THEN CAST(json_extract_string(j_lat, '$') AS DOUBLE) END) AS r_lat,
    coalesce(lon, CASE WHEN json_type(j_lon) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(j_lon AS DOUBLE)
                       WHEN json_type(j_lon) = 'VARCHAR' AND regexp_full_match(json_extract_string(j_lon, '$'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                       THEN CAST(json_extract_string(j_lon, '$') AS DOUBLE) END) AS r_lon
  FROM keys
),
cleaned AS (
  SELECT t.*,
    lower(coalesce(r_icao, '')) AS hex,
    nullif(trim(r_callsign, ws.w), '') AS flight,
    trim(r_type_desc, ws.w) AS d_s
  FROM texts t, ws
),
described AS (
  SELECT c.*,
    CASE WHEN length(d_s) >= 2 AND left(d_s, 1) = '{' AND right(d_s, 1) = '}'
         THEN substr(d_s, 2, length(d_s) - 2) END AS d_inner
  FROM cleaned c
)
SELECT d.*,
  nullif(CASE
    WHEN d_inner IS NULL THEN d_s
    WHEN left(d_inner, 1) = '"' THEN
      CASE WHEN instr(substr(d_inner, 2), '"') > 0 THEN substr(d_inner, 2, instr(substr(d_inner, 2), '"') - 1)
           WHEN length(d_inner) < 2 THEN ''
           ELSE substr(d_inner, 2, length(d_inner) - 2) END
    ELSE trim(split_part(d_inner, ',', 1), ws.w)
  END, '') AS "desc",
  CASE WHEN r_lat IS NOT NULL AND r_lon IS NOT NULL THEN r_lat END AS p_lat,
  CASE WHEN r_lat IS NOT NULL AND r_lon IS NOT NULL THEN r_lon END AS p_lon
FROM described d, ws
