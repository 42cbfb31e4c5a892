SELECT count(DISTINCT id) AS messages FROM adsb_messages
