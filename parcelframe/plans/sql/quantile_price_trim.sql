-- uses: base_dataset
SELECT src_file, item_pos, adjusted_price_per_m2
FROM base_dataset,
     (SELECT quantile_cont(adjusted_price_per_m2, 0.02) AS lo, quantile_cont(adjusted_price_per_m2, 0.98) AS hi
      FROM base_dataset) b
WHERE adjusted_price_per_m2 IS NULL OR (adjusted_price_per_m2 >= b.lo AND adjusted_price_per_m2 <= b.hi)
