-- uses: locations
SELECT address_key, arg_min(name, (d, name)) AS nearest_station, min(d) AS dist_to_station,
       arg_min(lines, (d, name)) AS station_lines
FROM (
  SELECT l.address_key, s.name, s.lines,
         2 * 6371000.0 * asin(sqrt(least(1.0, sin((radians(s.lat) - radians(l.lat)) / 2) ^ 2
           + cos(radians(l.lat)) * cos(radians(s.lat)) * sin((radians(s.lng) - radians(l.lng)) / 2) ^ 2))) AS d
  FROM locations l CROSS JOIN stations s)
GROUP BY address_key
