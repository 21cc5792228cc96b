WITH names AS (
  SELECT DISTINCT name FROM (
    SELECT trim(sgg_nm) AS name FROM regions
    UNION ALL
    SELECT trim(sgg_name) AS name FROM land_index_raw)
), keyed AS (
  SELECT name, replace(replace(replace(replace(replace(replace(replace(replace(name,
           '특별시', ''), '광역시', ''), '특별자치시', ''), '특별자치도', ''), '시', ''), '군', ''), '구', ''), ' ', '') AS sgg_key
  FROM names
)
SELECT sgg_key, list_sort(list(name)) AS names, CAST(count(*) AS INTEGER) AS n_names
FROM keyed GROUP BY sgg_key HAVING count(*) > 1
