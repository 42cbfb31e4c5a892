SELECT id, r_icao AS icao, r_callsign AS callsign, r_registration AS registration,
  r_type_code AS type_code, r_type_desc AS type_desc, r_squawk AS squawk, r_altitude AS altitude,
  r_speed AS speed, r_heading AS heading, r_vertical_rate AS vertical_rate, r_lat AS lat, r_lon AS lon
FROM ${fragment:records}
