-- uses: training_set, land_master
base_dataset AS (
  SELECT t.*, m.land_index, b.latest_index,
    CASE WHEN m.land_index IS NOT NULL AND b.latest_index IS NOT NULL AND t.building_ar <> 0
         THEN t.deal_amount * 10000 / t.building_ar * b.latest_index / m.land_index END AS adjusted_price_per_m2
  FROM (
    SELECT *, replace(replace(replace(replace(replace(replace(replace(replace(sgg_name_filled,
           '특별시', ''), '광역시', ''), '특별자치시', ''), '특별자치도', ''), '시', ''), '군', ''), '구', ''), ' ', '') AS sgg_key
    FROM (
      SELECT *,
        CASE WHEN sggCd = '36110' AND (sggNm IS NULL OR trim(sggNm) = '')
             THEN coalesce((SELECT min(sgg_nm) FROM regions WHERE sgg_cd = '36110'), sggNm)
             ELSE sggNm END AS sgg_name_filled
      FROM training_set)) t
  LEFT JOIN land_master m ON t.sgg_key = m.sgg_key AND t.deal_ym = m.deal_ym
  LEFT JOIN (SELECT sgg_key, land_index AS latest_index FROM land_master WHERE deal_ym = '202603') b
    ON t.sgg_key = b.sgg_key
)
