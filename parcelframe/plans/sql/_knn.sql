-- uses: priced
knn AS (
  SELECT p.src_file, p.item_pos,
         round_even(coalesce(k.v, (SELECT avg(adjusted_price_per_m2) FROM priced)) * 100, 0) / 100 AS spatial_knn_price
  FROM priced p
  LEFT JOIN (
    SELECT src_file, item_pos,
           CASE WHEN count(*) FILTER (WHERE d = 0) > 0 THEN avg(t) FILTER (WHERE d = 0)
                ELSE sum(t / d) / sum(1 / d) END AS v
    FROM (
      SELECT a.src_file, a.item_pos, b.adjusted_price_per_m2 AS t,
             sqrt((a.lat - b.lat) ^ 2 + (a.lng - b.lng) ^ 2) AS d,
             row_number() OVER (PARTITION BY a.src_file, a.item_pos
                                ORDER BY sqrt((a.lat - b.lat) ^ 2 + (a.lng - b.lng) ^ 2), b.src_file, b.item_pos) AS rn
      FROM priced a JOIN priced b ON a.fold <> b.fold
      WHERE a.lat IS NOT NULL AND a.lng IS NOT NULL AND b.lat IS NOT NULL AND b.lng IS NOT NULL)
    WHERE rn <= 15
    GROUP BY src_file, item_pos) k
  ON p.src_file = k.src_file AND p.item_pos = k.item_pos AND p.lat IS NOT NULL AND p.lng IS NOT NULL
)
