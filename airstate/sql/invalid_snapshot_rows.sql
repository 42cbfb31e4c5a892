SELECT DISTINCT id, snapshot,
  CASE WHEN NOT json_valid(snapshot) THEN 'malformed' ELSE 'not_object' END AS problem
FROM adsb_snapshots
WHERE snapshot IS NOT NULL
  AND (NOT json_valid(snapshot) OR json_type(CASE WHEN json_valid(snapshot) THEN snapshot END) <> 'OBJECT')
