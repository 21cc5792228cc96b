-- uses: hotspots
SELECT sggNm, src_file, item_pos, lat, lng, adjusted_price_per_m2 FROM hotspots
