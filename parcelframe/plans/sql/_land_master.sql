land_master AS (
  SELECT replace(replace(replace(replace(replace(replace(replace(replace(sgg_name,
           '특별시', ''), '광역시', ''), '특별자치시', ''), '특별자치도', ''), '시', ''), '군', ''), '구', ''), ' ', '') AS sgg_key,
         CAST(deal_ym AS VARCHAR) AS deal_ym,
         avg(land_index) AS land_index,
         CAST(count(*) AS INTEGER) AS n_rows
  FROM land_index_raw
  WHERE land_index IS NOT NULL
  GROUP BY 1, 2
)
