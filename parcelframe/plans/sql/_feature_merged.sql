-- uses: training_set, feature_current
feature_merged AS (
  SELECT t.*, f.bcRat, f.vlRat, f.strctCdNm, f.is_violation, f.dist_to_subway, f.subway_line_count, f.cafe_count_200m
  FROM (SELECT *, sggCd || '_' || umdNm || '_' || jibun AS unique_key FROM training_set) t
  LEFT JOIN feature_current f ON t.unique_key = f.unique_key
)
