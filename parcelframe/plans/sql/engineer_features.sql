-- uses: training_set
SELECT src_file, item_pos,
  CASE WHEN try_cast(trim(buildYear) AS INTEGER) IS NOT NULL
        AND try_cast(dealYear AS INTEGER) - try_cast(trim(buildYear) AS INTEGER) >= 0
       THEN try_cast(dealYear AS INTEGER) - try_cast(trim(buildYear) AS INTEGER) ELSE 0 END AS age,
  CASE WHEN building_ar > 0 THEN deal_amount * 10000 / building_ar END AS price_per_m2,
  coalesce(buildingType = '집합', false) AS is_strata,
  coalesce(buyerGbn = '법인', false) OR coalesce(slerGbn = '법인', false) AS is_corporate_deal
FROM training_set
