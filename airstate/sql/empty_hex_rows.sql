SELECT id, icao, captured_at, snapshot FROM ${fragment:records}
WHERE hex = '' AND (icao IS NULL OR icao = '')
