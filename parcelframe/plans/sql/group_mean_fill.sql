-- uses: feature_merged
WITH b AS (SELECT umdNm, avg(bcRat) AS m FROM feature_merged WHERE umdNm IS NOT NULL GROUP BY umdNm),
     v AS (SELECT landUse, avg(vlRat) AS m FROM feature_merged WHERE landUse IS NOT NULL GROUP BY landUse),
     a AS (SELECT avg(bcRat) AS m FROM feature_merged)
SELECT t.src_file, t.item_pos, round(coalesce(t.bcRat, b.m, a.m), 2) AS bcRat, round(coalesce(t.vlRat, v.m, 220.0), 2) AS vlRat
FROM feature_merged t LEFT JOIN b USING (umdNm) LEFT JOIN v USING (landUse) CROSS JOIN a
