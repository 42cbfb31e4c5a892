WITH r AS (SELECT DISTINCT id, hex, flight, captured_at FROM ${fragment:records} WHERE hex <> '' AND captured_at IS NOT NULL),
o AS (
  SELECT *, CASE WHEN epoch_us(captured_at) - epoch_us(lag(captured_at) OVER w) <= 60000000 THEN 0 ELSE 1 END AS opens
  FROM r WINDOW w AS (PARTITION BY hex ORDER BY captured_at, id)
),
v AS (SELECT *, sum(opens) OVER (PARTITION BY hex ORDER BY captured_at, id) AS visit FROM o)
SELECT hex, min(captured_at) AS first_at, max(captured_at) AS last_at, count(*) AS observations,
  list_sort(coalesce(list(DISTINCT flight) FILTER (flight IS NOT NULL), CAST([] AS VARCHAR[]))) AS flights
FROM v GROUP BY hex, visit
