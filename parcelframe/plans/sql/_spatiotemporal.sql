-- uses: priced, knn
spatiotemporal AS (
  SELECT p.src_file, p.item_pos,
    round_even(2 * 6367.0 * asin(sqrt(least(1.0, sin((radians(c.clat) - radians(p.lat)) / 2) ^ 2
        + cos(radians(p.lat)) * cos(radians(c.clat)) * sin((radians(c.clng) - radians(p.lng)) / 2) ^ 2))) * 10000, 0) / 10000
      AS dist_to_sgg_center,
    k.spatial_knn_price,
    CAST((CAST(p.dealYear AS INTEGER) - 2021) * 4 + floor(CAST(p.dealMonth AS INTEGER) / 3) AS INTEGER) AS price_momentum
  FROM priced p
  JOIN knn k USING (src_file, item_pos)
  LEFT JOIN (
    SELECT g.sggCd, coalesce(g.clat, a.la) AS clat, coalesce(g.clng, a.ln) AS clng
    FROM (SELECT DISTINCT sggCd FROM priced) s
    LEFT JOIN (SELECT sggCd, median(lat) AS clat, median(lng) AS clng FROM priced
               WHERE lat IS NOT NULL AND lng IS NOT NULL GROUP BY sggCd) g USING (sggCd)
    CROSS JOIN (SELECT median(lat) AS la, median(lng) AS ln FROM priced WHERE lat IS NOT NULL AND lng IS NOT NULL) a
    ) c ON p.sggCd = c.sggCd
)
