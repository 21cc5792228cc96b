training_set AS (
  SELECT * EXCLUDE (rn),
         dealYear || CASE WHEN length(dealMonth) < 2 THEN lpad(dealMonth, 2, '0') ELSE dealMonth END AS deal_ym
  FROM (
    SELECT *,
      row_number() OVER (PARTITION BY sggCd, umdNm, jibun, deal_amount, building_ar, dealYear, dealMonth, dealDay
                         ORDER BY collected_at, src_file, item_pos) AS rn
    FROM (
      SELECT *,
        CASE WHEN isfinite(try_cast(trim(replace(dealAmount, ',', '')) AS DOUBLE))
             THEN try_cast(trim(replace(dealAmount, ',', '')) AS DOUBLE) END AS deal_amount,
        CASE WHEN isfinite(try_cast(trim(buildingAr) AS DOUBLE))
             THEN try_cast(trim(buildingAr) AS DOUBLE) END AS building_ar
      FROM deals
      WHERE cdealType IS DISTINCT FROM 'O')
    WHERE deal_amount IS NOT NULL AND building_ar IS NOT NULL)
  WHERE rn = 1
)
