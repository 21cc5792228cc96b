-- uses: training_set
SELECT src_file, item_pos, floor_num,
  CASE WHEN floor_num >= 25 THEN '철골철근콘크리트구조'
       WHEN yr < 1990 AND floor_num <= 3 THEN '벽돌구조'
       WHEN yr >= 1990 THEN '철근콘크리트구조'
       ELSE '철근콘크리트구조' END AS strct
FROM (
  SELECT src_file, item_pos,
    coalesce(CASE WHEN isfinite(try_cast(trim(floor) AS DOUBLE)) THEN try_cast(trim(floor) AS DOUBLE) END, 5.0) AS floor_num,
    coalesce(CASE WHEN isfinite(try_cast(trim(buildYear) AS DOUBLE)) THEN try_cast(trim(buildYear) AS DOUBLE) END, 2005.0) AS yr
  FROM training_set)
