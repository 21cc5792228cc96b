-- uses: feature_merged
SELECT src_file, item_pos, unique_key, bcRat, vlRat, strctCdNm, is_violation, dist_to_subway, subway_line_count,
       cafe_count_200m
FROM feature_merged
