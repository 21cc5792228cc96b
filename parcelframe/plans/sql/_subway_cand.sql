-- uses: locations
subway_cand AS (
  SELECT * FROM (
    SELECT l.address_key, p.poi_id, p.place_name, p.category_name,
           2 * 6371000.0 * asin(sqrt(least(1.0, sin((radians(p.lat) - radians(l.lat)) / 2) ^ 2
             + cos(radians(l.lat)) * cos(radians(p.lat)) * sin((radians(p.lng) - radians(l.lng)) / 2) ^ 2))) AS d
    FROM locations l CROSS JOIN (SELECT * FROM pois WHERE category = 'SW8') p)
  WHERE d <= 5000
)
