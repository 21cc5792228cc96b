-- uses: training_set
SELECT unique_key, count(*) AS n_deals
FROM (SELECT sggCd || '_' || umdNm || '_' || jibun AS unique_key FROM training_set)
WHERE unique_key IS NOT NULL
  AND unique_key NOT IN (SELECT unique_key FROM feature_cache WHERE status = 'SUCCESS')
GROUP BY unique_key
