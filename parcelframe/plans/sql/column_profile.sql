-- uses: base_dataset
SELECT 'deal_amount' AS column_name, count(deal_amount) AS n_non_null, avg(deal_amount) AS mean,
       quantile_cont(deal_amount, 0.05) AS p05, quantile_cont(deal_amount, 0.95) AS p95,
       NULL::VARCHAR AS top_value, NULL::DOUBLE AS top_share FROM base_dataset
UNION ALL
SELECT 'building_ar', count(building_ar), avg(building_ar), quantile_cont(building_ar, 0.05),
       quantile_cont(building_ar, 0.95), NULL, NULL FROM base_dataset
UNION ALL
SELECT 'adjusted_price_per_m2', count(adjusted_price_per_m2), avg(adjusted_price_per_m2),
       quantile_cont(adjusted_price_per_m2, 0.05), quantile_cont(adjusted_price_per_m2, 0.95), NULL, NULL
FROM base_dataset
UNION ALL
SELECT column_name, n_non_null, NULL, NULL, NULL, top_value, top_share FROM (
  SELECT column_name,
         sum(cnt) FILTER (WHERE value IS NOT NULL) AS n_non_null,
         arg_min(value, (-cnt, value)) FILTER (WHERE value IS NOT NULL) AS top_value,
         max(cnt) FILTER (WHERE value IS NOT NULL) / sum(cnt) AS top_share
  FROM (
    SELECT 'buildingUse' AS column_name, buildingUse AS value, count(*) AS cnt FROM base_dataset GROUP BY 2
    UNION ALL SELECT 'landUse', landUse, count(*) FROM base_dataset GROUP BY 2
    UNION ALL SELECT 'buyerGbn', buyerGbn, count(*) FROM base_dataset GROUP BY 2)
  GROUP BY column_name)
