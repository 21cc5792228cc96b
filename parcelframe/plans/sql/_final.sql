-- uses: enriched
final AS (
  SELECT e.src_file, e.item_pos,
    CASE WHEN e.bcRat > 100 THEN coalesce(gb.m, (SELECT median(bcRat) FROM enriched WHERE bcRat <= 100)) ELSE e.bcRat END AS bcRat,
    CASE WHEN e.vlRat > 2000 THEN coalesce(gv.m, (SELECT median(vlRat) FROM enriched WHERE vlRat <= 2000)) ELSE e.vlRat END AS vlRat,
    CAST(round_even(coalesce(e.y, gy.m, (SELECT median(y) FROM (SELECT CASE WHEN isfinite(try_cast(trim(build_year) AS DOUBLE)) THEN try_cast(trim(build_year) AS DOUBLE) END AS y FROM enriched))), 0) AS INTEGER) AS build_year,
    coalesce(e.lat, gl.la, (SELECT median(lat) FROM enriched)) AS lat,
    coalesce(e.lng, gl.ln, (SELECT median(lng) FROM enriched)) AS lng,
    round_even(coalesce(gu.m, (SELECT avg(adjusted_price_per_m2) FROM enriched)) * 100, 0) / 100 AS umd_encoded,
    CASE WHEN trim(e.strctCdNm) IN ('철근콘크리트구조', '철골철근콘크리트구조', '일반철골구조', '벽돌구조', '프리케스트콘크리트구조')
         THEN trim(e.strctCdNm) ELSE '기타구조' END AS strct,
    coalesce(e.buyerGbn = '법인', false) OR coalesce(e.slerGbn = '법인', false) AS is_corporate_deal
  FROM (SELECT *, CASE WHEN isfinite(try_cast(trim(build_year) AS DOUBLE)) THEN try_cast(trim(build_year) AS DOUBLE) END AS y
        FROM enriched) e
  LEFT JOIN (SELECT landUse, median(bcRat) AS m FROM enriched WHERE landUse IS NOT NULL AND bcRat <= 100 GROUP BY landUse) gb
    ON e.landUse = gb.landUse
  LEFT JOIN (SELECT landUse, median(vlRat) AS m FROM enriched WHERE landUse IS NOT NULL AND vlRat <= 2000 GROUP BY landUse) gv
    ON e.landUse = gv.landUse
  LEFT JOIN (SELECT sggNm, median(CASE WHEN isfinite(try_cast(trim(build_year) AS DOUBLE)) THEN try_cast(trim(build_year) AS DOUBLE) END) AS m
             FROM enriched WHERE sggNm IS NOT NULL GROUP BY sggNm) gy ON e.sggNm = gy.sggNm
  LEFT JOIN (SELECT umdNm, median(lat) AS la, median(lng) AS ln FROM enriched WHERE umdNm IS NOT NULL GROUP BY umdNm) gl
    ON e.umdNm = gl.umdNm
  LEFT JOIN (SELECT umdNm, avg(adjusted_price_per_m2) AS m FROM enriched WHERE umdNm IS NOT NULL GROUP BY umdNm) gu
    ON e.umdNm = gu.umdNm
)
