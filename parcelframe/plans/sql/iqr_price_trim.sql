-- uses: base_dataset
SELECT src_file, item_pos, adjusted_price_per_m2
FROM base_dataset,
     (SELECT quantile_cont(adjusted_price_per_m2, 0.25) AS q1, quantile_cont(adjusted_price_per_m2, 0.75) AS q3
      FROM base_dataset) b
WHERE adjusted_price_per_m2 IS NULL
   OR (adjusted_price_per_m2 >= b.q1 - 1.5 * (b.q3 - b.q1) AND adjusted_price_per_m2 <= b.q3 + 1.5 * (b.q3 - b.q1))
