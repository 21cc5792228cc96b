-- uses: register_merged, geo_answers
SELECT src_file, item_pos,
       CASE WHEN own THEN m.lat WHEN found THEN g.lat END AS lat,
       CASE WHEN own THEN m.lng WHEN found THEN g.lng END AS lng,
       CASE WHEN own THEN 'cache' WHEN found THEN 'geocode' END AS point_source
FROM (SELECT *, lat IS NOT NULL AND lng IS NOT NULL AS own FROM register_merged) m
LEFT JOIN (SELECT query, lat, lng, true AS found FROM geo_answers
           WHERE kind = 'address' AND found AND lat IS NOT NULL AND lng IS NOT NULL) g
  ON g.query = trim(m.sggNm || ' ' || m.umdNm || ' ' || m.jibun)
 AND trim(m.sggNm) <> '' AND trim(m.umdNm) <> '' AND trim(m.jibun) <> ''
