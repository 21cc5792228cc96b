-- uses: feature_current
SELECT unique_key, dist_to_subway,
       CASE WHEN dist_to_subway <= 150 THEN 'near' WHEN dist_to_subway <= 400 THEN 'mid'
            WHEN dist_to_subway IS NOT NULL THEN 'far' END AS band
FROM feature_current
