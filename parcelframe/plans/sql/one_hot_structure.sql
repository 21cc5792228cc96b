-- uses: feature_current
SELECT unique_key,
       CAST(s = '철근콘크리트구조' AS INTEGER) AS strct_rc,
       CAST(s = '철골철근콘크리트구조' AS INTEGER) AS strct_src,
       CAST(s = '일반철골구조' AS INTEGER) AS strct_steel,
       CAST(s = '벽돌구조' AS INTEGER) AS strct_brick,
       CAST(s = '프리케스트콘크리트구조' AS INTEGER) AS strct_pc,
       CAST(s NOT IN ('철근콘크리트구조', '철골철근콘크리트구조', '일반철골구조', '벽돌구조', '프리케스트콘크리트구조') AS INTEGER) AS strct_other
FROM (SELECT unique_key, coalesce(trim(strctCdNm), '') AS s FROM feature_current)
