-- uses: training_set, response_items
SELECT field, n_train, n_new,
       coalesce(null_train, 0) / nullif(n_train, 0) AS null_share_train,
       coalesce(null_new, 0) / nullif(n_new, 0) AS null_share_new,
       unseen / nullif(n_new - coalesce(null_new, 0), 0) AS unseen_share,
       CASE WHEN n_train > 0 AND n_new > 0 THEN distance END AS distance
FROM (
  SELECT field, CAST(max(n_train) AS BIGINT) AS n_train, CAST(max(n_new) AS BIGINT) AS n_new,
         sum(t) FILTER (value IS NULL) AS null_train, sum(n) FILTER (value IS NULL) AS null_new,
         sum(CASE WHEN value IS NOT NULL AND t = 0 THEN n ELSE 0 END) AS unseen,
         sum(abs(t / greatest(n_train, 1) - n / greatest(n_new, 1))) / 2 AS distance
  FROM (
    SELECT *, sum(t) OVER (PARTITION BY field) AS n_train, sum(n) OVER (PARTITION BY field) AS n_new
    FROM (
      SELECT field, value, count(*) FILTER (side = 't') AS t, count(*) FILTER (side = 'n') AS n
      FROM (
        SELECT side, unnest(['umdNm', 'floor', 'buildYear', 'buildingType', 'buildingUse', 'landUse', 'buyerGbn', 'slerGbn', 'dealingGbn']) AS field,
               unnest([umdNm, floor, buildYear, buildingType, buildingUse, landUse, buyerGbn, slerGbn, dealingGbn]) AS value
        FROM (
          SELECT 't' AS side, umdNm, floor, buildYear, buildingType, buildingUse, landUse, buyerGbn, slerGbn, dealingGbn FROM training_set
          UNION ALL
          SELECT 'n', umdNm, floor, buildYear, buildingType, buildingUse, landUse, buyerGbn, slerGbn, dealingGbn FROM response_items
          WHERE cdealType IS DISTINCT FROM 'O' AND isfinite(try_cast(trim(replace(dealAmount, ',', '')) AS DOUBLE))
            AND isfinite(try_cast(trim(buildingAr) AS DOUBLE))))
      GROUP BY field, value))
  GROUP BY field)
