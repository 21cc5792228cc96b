-- uses: locations, subway_cand
SELECT l.address_key, n.poi_id, n.place_name, n.d AS dist_to_subway
FROM locations l
LEFT JOIN (SELECT address_key, arg_min(poi_id, (d, poi_id)) AS poi_id, arg_min(place_name, (d, poi_id)) AS place_name,
                  min(d) AS d
           FROM subway_cand GROUP BY address_key) n USING (address_key)
