-- uses: training_set
SELECT address_key, min(sggNm) AS sggNm, min(umdNm) AS umdNm, min(jibun) AS jibun, count(*) AS n_deals
FROM (SELECT *, sggNm || '_' || umdNm || '_' || jibun AS address_key FROM training_set)
WHERE address_key IS NOT NULL
  AND address_key NOT IN (SELECT address_key FROM address_cache)
GROUP BY address_key
HAVING bool_or(buildYear IS NULL OR trim(buildYear) = '' OR trim(buildYear) = '0' OR plottageAr IS NULL)
