-- uses: locations
SELECT l.address_key, CAST(coalesce(c.n, 0) AS INTEGER) AS cafe_count_200m
FROM locations l
LEFT JOIN (
  SELECT address_key, count(DISTINCT poi_id) AS n FROM (
    SELECT l.address_key, p.poi_id,
           2 * 6371000.0 * asin(sqrt(least(1.0, sin((radians(p.lat) - radians(l.lat)) / 2) ^ 2
             + cos(radians(l.lat)) * cos(radians(p.lat)) * sin((radians(p.lng) - radians(l.lng)) / 2) ^ 2))) AS d
    FROM locations l CROSS JOIN (SELECT * FROM pois WHERE category = 'CE7') p)
  WHERE d <= 200 GROUP BY address_key) c USING (address_key)
