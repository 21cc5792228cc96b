-- uses: register_merged, common_area
masked AS (
  SELECT r.* EXCLUDE (parking_count), c.pubuse_ar AS pubuse_raw,
         CASE WHEN c.pubuse_ar = 0 THEN NULL ELSE c.pubuse_ar END AS pubuse_ar,
         CASE WHEN r.parking_count = 0
                   AND NOT coalesce(CASE WHEN isfinite(try_cast(trim(r.build_year) AS DOUBLE))
                                         THEN try_cast(trim(r.build_year) AS DOUBLE) END < 1980 AND r.building_ar <= 30, false)
              THEN NULL ELSE r.parking_count END AS parking_count
  FROM register_merged r JOIN common_area c ON r.src_file = c.src_file AND r.item_pos = c.item_pos
)
