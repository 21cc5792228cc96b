-- uses: register_merged
SELECT src_file, item_pos, address_key, build_year, plottage_ar, parking_count, building_name, lat, lng, road_address
FROM register_merged
