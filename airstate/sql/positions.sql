SELECT id, p_lat AS lat, p_lon AS lon,
  CASE WHEN p_lat IS NOT NULL THEN coalesce(CASE WHEN captured_at IS NOT NULL THEN
    printf('%.1f', greatest(epoch_us(${as_of}) - epoch_us(captured_at), 0) / 1e6)::DOUBLE END, 0.0) END AS seen_pos
FROM ${fragment:records}
