SELECT hex, min(captured_at) AS first_at, max(captured_at) AS last_at,
  last(r_registration ORDER BY captured_at, id) FILTER (r_registration IS NOT NULL) AS r,
  last(r_type_code ORDER BY captured_at, id) FILTER (r_type_code IS NOT NULL) AS t,
  last("desc" ORDER BY captured_at, id) FILTER ("desc" IS NOT NULL) AS "desc"
FROM ${fragment:records} WHERE hex <> '' AND captured_at IS NOT NULL
GROUP BY hex
