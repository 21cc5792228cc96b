-- uses: base_dataset
SELECT src_file, item_pos, sgg_key, deal_ym, deal_amount, building_ar, land_index, latest_index, adjusted_price_per_m2
FROM base_dataset
