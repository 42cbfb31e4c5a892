WITH c AS ${fragment:window_counts},
s AS (
  SELECT day, count(*) AS sessions_found, count(*) FILTER (WHERE written) AS documents_written,
    coalesce(sum(aircraft) FILTER (WHERE written), 0) AS aircraft_written,
    coalesce(sum(messages) FILTER (WHERE written), 0) AS messages_written
  FROM c GROUP BY day
)
SELECT d.day, coalesce(s.sessions_found, 0) AS sessions_found, coalesce(s.documents_written, 0) AS documents_written,
  CAST(coalesce(s.aircraft_written, 0) AS BIGINT) AS aircraft_written,
  CAST(coalesce(s.messages_written, 0) AS BIGINT) AS messages_written
FROM ${fragment:days} AS d LEFT JOIN s USING (day)
