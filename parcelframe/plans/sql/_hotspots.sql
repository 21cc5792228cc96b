-- uses: priced
hotspots AS (
  SELECT p.sggNm, p.src_file, p.item_pos, p.lat, p.lng, p.adjusted_price_per_m2
  FROM priced p
  JOIN (SELECT sggNm, quantile_cont(adjusted_price_per_m2, 0.95) AS p95 FROM priced
        WHERE lat IS NOT NULL AND lng IS NOT NULL AND sggNm IS NOT NULL GROUP BY sggNm) q USING (sggNm)
  WHERE p.lat IS NOT NULL AND p.lng IS NOT NULL AND p.adjusted_price_per_m2 >= q.p95
)
