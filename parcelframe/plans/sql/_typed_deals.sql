typed_deals AS (
  SELECT * FROM (
    SELECT *,
      CASE WHEN isfinite(try_cast(trim(replace(dealAmount, ',', '')) AS DOUBLE))
           THEN try_cast(trim(replace(dealAmount, ',', '')) AS DOUBLE) END AS deal_amount,
      CASE WHEN isfinite(try_cast(trim(buildingAr) AS DOUBLE))
           THEN try_cast(trim(buildingAr) AS DOUBLE) END AS building_ar
    FROM deals
    WHERE cdealType IS DISTINCT FROM 'O')
  WHERE deal_amount IS NOT NULL AND building_ar IS NOT NULL
)
