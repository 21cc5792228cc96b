-- uses: priced, hotspots
hotspot_dist AS (
  SELECT p.src_file, p.item_pos,
         coalesce(d.dist, (SELECT median(dist) FROM (
             SELECT min(2 * 6371.0 * asin(sqrt(least(1.0, sin((radians(h.lat) - radians(a.lat)) / 2) ^ 2
                    + cos(radians(a.lat)) * cos(radians(h.lat)) * sin((radians(h.lng) - radians(a.lng)) / 2) ^ 2)))) AS dist
             FROM priced a JOIN hotspots h ON a.sggNm = h.sggNm
             WHERE a.lat IS NOT NULL AND a.lng IS NOT NULL GROUP BY a.src_file, a.item_pos))) AS dist_to_closest_hotspot
  FROM priced p
  LEFT JOIN (
    SELECT a.src_file, a.item_pos,
           min(2 * 6371.0 * asin(sqrt(least(1.0, sin((radians(h.lat) - radians(a.lat)) / 2) ^ 2
               + cos(radians(a.lat)) * cos(radians(h.lat)) * sin((radians(h.lng) - radians(a.lng)) / 2) ^ 2)))) AS dist
    FROM priced a JOIN hotspots h ON a.sggNm = h.sggNm
    WHERE a.lat IS NOT NULL AND a.lng IS NOT NULL
    GROUP BY a.src_file, a.item_pos) d
  ON p.src_file = d.src_file AND p.item_pos = d.item_pos
)
