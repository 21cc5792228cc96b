-- uses: hotspot_dist
SELECT src_file, item_pos, dist_to_closest_hotspot FROM hotspot_dist
