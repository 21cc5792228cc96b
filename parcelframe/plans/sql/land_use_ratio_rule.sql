-- uses: training_set
SELECT src_file, item_pos,
  CASE WHEN contains(x, '1종') OR NOT contains(x, '일반주거') THEN 150.0
       WHEN contains(x, '2종') THEN 200.0
       WHEN contains(x, '3종') THEN 250.0
       WHEN contains(x, '준주거') THEN 400.0
       WHEN contains(x, '상업') THEN 800.0
       ELSE 220.0 END AS vl_default
FROM (SELECT src_file, item_pos, coalesce(landUse, 'nan') AS x FROM training_set)
