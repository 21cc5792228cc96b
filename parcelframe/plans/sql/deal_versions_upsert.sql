SELECT src_file, item_pos, sggCd, umdNm, jibun, dealAmount, dealingGbn, estateAgentSggNm, collected_at
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY sggCd, umdNm, jibun, dealAmount, buildingAr, dealYear, dealMonth, dealDay
      ORDER BY collected_at DESC, src_file DESC, item_pos DESC) AS rn
  FROM deals)
WHERE rn = 1 AND cdealType IS DISTINCT FROM 'O'
