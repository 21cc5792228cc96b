-- uses: training_set, register_current
WITH k AS (SELECT DISTINCT sggNm || '_' || umdNm || '_' || jibun AS address_key FROM training_set
           WHERE sggNm IS NOT NULL AND umdNm IS NOT NULL AND jibun IS NOT NULL),
     j AS (SELECT k.address_key, r.status FROM k LEFT JOIN register_current r USING (address_key))
SELECT count(*) AS total,
       count(status) AS cached,
       count(*) FILTER (WHERE status = 'SUCCESS') AS success,
       count(*) - count(status) AS pending,
       CASE WHEN count(*) > 0 THEN 100.0 * count(status) / count(*) ELSE 0.0 END AS pct_cached
FROM j
