-- uses: priced, knn, feature_merged
enriched AS (
  SELECT p.*, k.spatial_knn_price, f.bcRat, f.vlRat, f.strctCdNm
  FROM priced p JOIN knn k USING (src_file, item_pos)
  LEFT JOIN (SELECT src_file, item_pos, bcRat, vlRat, strctCdNm FROM feature_merged) f USING (src_file, item_pos)
)
