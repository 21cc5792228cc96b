-- uses: sales
SELECT * FROM (
  SELECT d.src_file, d.item_pos,
         CAST(row_number() OVER (PARTITION BY d.src_file, d.item_pos
                                 ORDER BY round(abs(c.building_ar - d.building_ar), 2), c.day DESC, c.src_file, c.item_pos) AS INTEGER) AS rank,
         c.src_file AS comp_src_file, c.item_pos AS comp_item_pos,
         round(abs(c.building_ar - d.building_ar), 2) AS area_gap, c.adjusted_price_per_m2 AS comp_price
  FROM sales d JOIN sales c ON c.sggCd = d.sggCd AND c.umdNm = d.umdNm AND c.buildingUse = d.buildingUse AND c.day < d.day)
WHERE rank <= 5
