-- uses: final
SELECT src_file, item_pos, bcRat, vlRat, build_year, lat, lng, umd_encoded, strct, is_corporate_deal FROM final
