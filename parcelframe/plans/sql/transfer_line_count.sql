-- uses: locations, subway_cand
WITH n AS (
  SELECT address_key, arg_min(place_name, (d, poi_id)) AS nearest_name FROM subway_cand GROUP BY address_key
), b AS (
  SELECT address_key, split_part(split_part(nearest_name, ' ', 1), '역', 1) AS base FROM n
), c AS (
  SELECT s.address_key,
         count(DISTINCT coalesce(CASE WHEN len(string_split(s.category_name, ' > ')) >= 3
                                      THEN string_split(s.category_name, ' > ')[3] END, s.place_name)) AS k
  FROM subway_cand s JOIN b USING (address_key)
  WHERE contains(s.place_name, b.base)
  GROUP BY s.address_key
)
SELECT l.address_key,
       CAST(CASE WHEN b.address_key IS NOT NULL THEN greatest(coalesce(c.k, 0), 1) END AS INTEGER) AS subway_line_count
FROM locations l LEFT JOIN b USING (address_key) LEFT JOIN c USING (address_key)
