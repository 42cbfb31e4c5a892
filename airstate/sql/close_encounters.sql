WITH p AS (
  SELECT *, regexp_replace(regexp_replace(hex,
      '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
      '', 'g'), '^~', '') AS aircraft,
    epoch_us(captured_at) AS at, radians(lat) AS b, radians(lon) AS l
  FROM ${fragment:places} WHERE feet <> 0
),
met AS (
  SELECT x.aircraft AS aircraft_a, y.aircraft AS aircraft_b, least(x.captured_at, y.captured_at) AS begins,
    greatest(x.captured_at, y.captured_at) AS ends,
    2 * 6371 * asin(least(1, sqrt((cos(x.b) * cos(x.l) - cos(y.b) * cos(y.l)) ** 2
      + (cos(x.b) * sin(x.l) - cos(y.b) * sin(y.l)) ** 2 + (sin(x.b) - sin(y.b)) ** 2) / 2)) AS km
  FROM p x JOIN p y ON y.at BETWEEN x.at - 60000000 AND x.at + 60000000
  WHERE x.aircraft <> '' AND x.aircraft < y.aircraft AND abs(x.feet - y.feet) <= 1000
)
SELECT aircraft_a, aircraft_b, count(*) AS contacts, min(km) AS closest_km, min(begins) AS first_at, max(ends) AS last_at
FROM met WHERE km <= 9.26 GROUP BY ALL
