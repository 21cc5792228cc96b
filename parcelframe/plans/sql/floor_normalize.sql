SELECT DISTINCT src_file, item_pos,
  CASE WHEN floor IS NULL OR trim(floor) = '' OR lower(trim(floor)) = 'nan' OR trim(floor) = 'None'
       THEN 'Unknown' ELSE trim(floor) END AS floor_norm
FROM deals
