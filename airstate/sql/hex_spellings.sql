WITH r AS (SELECT hex, icao, id FROM ${fragment:records} WHERE hex <> ''),
p AS (SELECT hex, icao, count(DISTINCT id) AS rows FROM r GROUP BY hex, icao)
SELECT hex, icao, rows FROM p
WHERE hex IN (SELECT hex FROM p GROUP BY hex HAVING count(*) >= 2)
