-- uses: oof, hotspot_dist
SELECT o.src_file, o.item_pos, o.umd_encoded_oof, h.dist_to_closest_hotspot
FROM oof o JOIN hotspot_dist h USING (src_file, item_pos)
