-- uses: land_master
SELECT sgg_key, deal_ym, land_index, n_rows FROM land_master
