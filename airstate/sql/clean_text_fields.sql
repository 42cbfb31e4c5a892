WITH ws AS (
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31)
      || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195)
      || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202)
      || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w
),
s AS (
  SELECT DISTINCT o.id, nullif(trim(o.callsign, ws.w), '') AS flight, trim(o.type_desc, ws.w) AS d_s
  FROM adsb_snapshots o, ws
),
d AS (
  SELECT *, CASE WHEN length(d_s) >= 2 AND left(d_s, 1) = '{' AND right(d_s, 1) = '}'
                 THEN substr(d_s, 2, length(d_s) - 2) END AS d_inner
  FROM s
)
SELECT id, flight,
  nullif(CASE
    WHEN d_inner IS NULL THEN d_s
    WHEN left(d_inner, 1) = '"' THEN
      CASE WHEN instr(substr(d_inner, 2), '"') > 0 THEN substr(d_inner, 2, instr(substr(d_inner, 2), '"') - 1)
           WHEN length(d_inner) < 2 THEN ''
           ELSE substr(d_inner, 2, length(d_inner) - 2) END
    ELSE trim(split_part(d_inner, ',', 1), ws.w)
  END, '') AS "desc"
FROM d, ws
