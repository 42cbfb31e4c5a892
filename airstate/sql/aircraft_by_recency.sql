WITH latest AS (
  SELECT id FROM (
    SELECT id, row_number() OVER (PARTITION BY icao ORDER BY captured_at DESC, id DESC) AS rn
    FROM adsb_snapshots WHERE captured_at >= ${window_start} AND captured_at < ${window_end}
  ) WHERE rn = 1
),
rec AS (SELECT * FROM ${fragment:records} AS r WHERE r.id IN (SELECT id FROM latest) AND r.hex <> '')
SELECT icao, hex, captured_at,
  CAST(row_number() OVER (ORDER BY captured_at DESC, icao ASC NULLS LAST) AS INTEGER) AS position
FROM rec
