-- uses: base_dataset
sales AS (
  SELECT *, try_cast(dealYear AS INTEGER) * 10000 + try_cast(dealMonth AS INTEGER) * 100 + try_cast(dealDay AS INTEGER) AS day
  FROM base_dataset,
       (SELECT quantile_cont(adjusted_price_per_m2, 0.02) AS lo, quantile_cont(adjusted_price_per_m2, 0.98) AS hi FROM base_dataset)
  WHERE adjusted_price_per_m2 BETWEEN lo AND hi
)
