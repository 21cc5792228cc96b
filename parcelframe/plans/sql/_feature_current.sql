feature_current AS (
  SELECT f.* EXCLUDE (rn), a.n_attempts
  FROM (SELECT *, row_number() OVER (
          PARTITION BY unique_key
          ORDER BY updated_at DESC, bcRat DESC, vlRat DESC, strctCdNm DESC, is_violation DESC,
                   dist_to_subway DESC, subway_line_count DESC, cafe_count_200m DESC) AS rn
        FROM feature_cache WHERE status = 'SUCCESS') f
  JOIN (SELECT unique_key, count(*) AS n_attempts FROM feature_cache GROUP BY unique_key) a USING (unique_key)
  WHERE rn = 1
)
