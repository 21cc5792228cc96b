-- uses: training_set, register_current
register_merged AS (
  SELECT t.*,
    CASE WHEN r.address_key IS NOT NULL AND (t.buildYear IS NULL OR trim(t.buildYear) = '' OR trim(t.buildYear) = '0')
         THEN r.buildYear ELSE t.buildYear END AS build_year,
    CASE WHEN r.address_key IS NOT NULL AND (t.p IS NULL OR t.p = 0) THEN r.plottageAr ELSE t.p END AS plottage_ar,
    r.parkingCount AS parking_count, r.buildingName AS building_name, r.lat AS lat, r.lng AS lng,
    r.road_address AS road_address, r.pubuse_items AS pubuse_items
  FROM (SELECT *, sggNm || '_' || umdNm || '_' || jibun AS address_key,
               CASE WHEN isfinite(try_cast(trim(plottageAr) AS DOUBLE)) THEN try_cast(trim(plottageAr) AS DOUBLE) END AS p
        FROM training_set) t
  LEFT JOIN (SELECT * FROM register_current WHERE status = 'SUCCESS') r ON t.address_key = r.address_key
)
