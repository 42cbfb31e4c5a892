-- Distances from the straight line between two points of the unit sphere.
WITH p AS (
  SELECT *, radians(lat) AS b, radians(lon - ${rx_lon}) AS turn, radians(${rx_lat}) AS a FROM ${fragment:places}
),
d AS (
  SELECT *, 2 * 6371 * asin(least(1, sqrt(
      (cos(b) * cos(turn) - cos(a)) ** 2 + (cos(b) * sin(turn)) ** 2 + (sin(b) - sin(a)) ** 2) / 2)) AS km,
    degrees(atan2(sin(turn) * cos(b), cos(a) * sin(b) - sin(a) * cos(b) * cos(turn))) AS angle
  FROM p
),
r AS (SELECT *, CAST(floor(CASE WHEN angle < 0 THEN angle + 360 ELSE angle END) AS INTEGER) % 360 AS bearing FROM d WHERE km > 0 AND km <= 500),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY bearing) AS positions,
    row_number() OVER (PARTITION BY bearing ORDER BY km DESC, captured_at DESC, id DESC) AS place
  FROM r
)
SELECT bearing, positions, km AS distance_km, hex, captured_at FROM ranked WHERE place = 1
