-- uses: feature_merged
WITH gb AS (SELECT landUse, median(bcRat) AS m FROM feature_merged
            WHERE landUse IS NOT NULL AND bcRat BETWEEN 0 AND 100 GROUP BY landUse),
     gv AS (SELECT landUse, median(vlRat) AS m FROM feature_merged
            WHERE landUse IS NOT NULL AND vlRat BETWEEN 0 AND 2000 GROUP BY landUse),
     ab AS (SELECT median(bcRat) AS m FROM feature_merged WHERE bcRat BETWEEN 0 AND 100),
     av AS (SELECT median(vlRat) AS m FROM feature_merged WHERE vlRat BETWEEN 0 AND 2000)
SELECT t.src_file, t.item_pos,
       CASE WHEN t.bcRat > 100 THEN coalesce(gb.m, (SELECT m FROM ab)) ELSE t.bcRat END AS bcRat,
       CASE WHEN t.vlRat > 2000 THEN coalesce(gv.m, (SELECT m FROM av)) ELSE t.vlRat END AS vlRat,
       coalesce(t.bcRat > 100, false) AS bc_fixed,
       coalesce(t.vlRat > 2000, false) AS vl_fixed
FROM feature_merged t LEFT JOIN gb USING (landUse) LEFT JOIN gv USING (landUse)
