-- uses: base_dataset, register_merged
priced AS (
  SELECT b.*, r.lat, r.lng, r.build_year,
         CAST(('0x' || substr(md5(b.src_file || ':' || CAST(b.item_pos AS VARCHAR)), 1, 8))::BIGINT % 5 AS INTEGER) AS fold
  FROM base_dataset b
  JOIN register_merged r ON b.src_file = r.src_file AND b.item_pos = r.item_pos,
       (SELECT quantile_cont(adjusted_price_per_m2, 0.02) AS lo, quantile_cont(adjusted_price_per_m2, 0.98) AS hi
        FROM base_dataset) q
  WHERE b.adjusted_price_per_m2 IS NOT NULL AND b.adjusted_price_per_m2 >= q.lo AND b.adjusted_price_per_m2 <= q.hi
)
