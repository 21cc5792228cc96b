-- uses: oof
SELECT src_file, item_pos, umd_encoded_oof FROM oof
