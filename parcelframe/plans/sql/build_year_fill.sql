-- uses: training_set
SELECT src_file, item_pos,
       CAST(round_even(coalesce(y, g.med, a.med), 0) AS INTEGER) AS build_year,
       y IS NULL AS filled
FROM (SELECT src_file, item_pos, sggNm,
             CASE WHEN isfinite(try_cast(trim(buildYear) AS DOUBLE)) THEN try_cast(trim(buildYear) AS DOUBLE) END AS y
      FROM training_set) t
LEFT JOIN (SELECT sggNm, median(y) AS med FROM (
             SELECT sggNm, CASE WHEN isfinite(try_cast(trim(buildYear) AS DOUBLE))
                                THEN try_cast(trim(buildYear) AS DOUBLE) END AS y FROM training_set)
           WHERE sggNm IS NOT NULL GROUP BY sggNm) g USING (sggNm)
CROSS JOIN (SELECT median(CASE WHEN isfinite(try_cast(trim(buildYear) AS DOUBLE))
                               THEN try_cast(trim(buildYear) AS DOUBLE) END) AS med FROM training_set) a
