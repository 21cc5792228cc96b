-- uses: register_merged
WITH g AS (SELECT umdNm, median(lat) AS la, median(lng) AS ln FROM register_merged
           WHERE umdNm IS NOT NULL GROUP BY umdNm),
     a AS (SELECT median(lat) AS la, median(lng) AS ln FROM register_merged)
SELECT t.src_file, t.item_pos,
       coalesce(t.lat, g.la, a.la) AS lat,
       coalesce(t.lng, g.ln, a.ln) AS lng,
       (t.lat IS NULL OR t.lng IS NULL) AS filled
FROM register_merged t LEFT JOIN g USING (umdNm) CROSS JOIN a
