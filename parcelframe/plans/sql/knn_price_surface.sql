-- uses: knn
SELECT src_file, item_pos, spatial_knn_price FROM knn
