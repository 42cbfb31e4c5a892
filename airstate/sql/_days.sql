-- Local days of the range: local midnight to the next local midnight in
-- ${tz}, the end capped at ${as_of}.
SELECT CAST(g.d AS DATE) AS day,
  timezone(${tz}, CAST(CAST(g.d AS DATE) AS TIMESTAMP)) AS day_start,
  least(timezone(${tz}, CAST(CAST(g.d AS DATE) + INTERVAL 1 DAY AS TIMESTAMP)), ${as_of}) AS day_end
FROM generate_series(CAST(${first_date} AS TIMESTAMP), CAST(${last_date} AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
