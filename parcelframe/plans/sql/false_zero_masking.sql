-- uses: masked
SELECT src_file, item_pos, pubuse_ar, parking_count FROM masked
