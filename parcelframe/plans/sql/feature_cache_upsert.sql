-- uses: feature_current
SELECT unique_key, bcRat, vlRat, strctCdNm, is_violation, dist_to_subway, subway_line_count, cafe_count_200m,
       updated_at, n_attempts
FROM feature_current
