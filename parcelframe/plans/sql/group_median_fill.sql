-- uses: feature_merged
WITH g AS (SELECT umdNm, median(bcRat) AS b, median(vlRat) AS v, median(dist_to_subway) AS d
           FROM feature_merged WHERE umdNm IS NOT NULL GROUP BY umdNm),
     a AS (SELECT coalesce(median(bcRat), 0) AS b, coalesce(median(vlRat), 0) AS v,
                  coalesce(median(dist_to_subway), 0) AS d FROM feature_merged)
SELECT t.src_file, t.item_pos,
       coalesce(t.bcRat, g.b, a.b) AS bcRat,
       coalesce(t.vlRat, g.v, a.v) AS vlRat,
       coalesce(t.dist_to_subway, g.d, a.d) AS dist_to_subway
FROM feature_merged t LEFT JOIN g USING (umdNm) CROSS JOIN a
