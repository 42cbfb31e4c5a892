SELECT DISTINCT id, CASE WHEN captured_at IS NOT NULL THEN
  printf('%.1f', greatest(epoch_us(${as_of}) - epoch_us(captured_at), 0) / 1e6)::DOUBLE END AS seen
FROM adsb_snapshots
