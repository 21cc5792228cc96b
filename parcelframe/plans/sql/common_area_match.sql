-- uses: common_area
SELECT src_file, item_pos, unit_pk, pubuse_ar FROM common_area
