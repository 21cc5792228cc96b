-- uses: register_current, geo_answers, reverse_answers
SELECT address_key, lot_query, road_query,
       coalesce(code, v.umd_cd, '10300') AS umd_cd,
       CASE WHEN code IS NOT NULL AND lot_hit THEN 'lot' WHEN code IS NOT NULL THEN 'road'
            WHEN v.umd_cd IS NOT NULL THEN 'reverse' ELSE 'default' END AS source,
       CASE WHEN code IS NOT NULL THEN CASE WHEN lot_hit THEN l_lat ELSE r_lat END ELSE own_lat END AS lat,
       CASE WHEN code IS NOT NULL THEN CASE WHEN lot_hit THEN l_lng ELSE r_lng END ELSE own_lng END AS lng
FROM (
  SELECT *, CASE WHEN lot_hit THEN l_umd WHEN road_hit THEN r_umd END AS code
  FROM (
    SELECT a.*, coalesce(l.found, false) AS lot_hit,
           NOT coalesce(l.found, false) AND a.road_query IS NOT NULL AND coalesce(r.found, false) AS road_hit,
           l.umd_cd AS l_umd, l.lat AS l_lat, l.lng AS l_lng, r.umd_cd AS r_umd, r.lat AS r_lat, r.lng AS r_lng
    FROM (
      SELECT address_key, lat AS own_lat, lng AS own_lng,
             trim(coalesce(sgg, '') || ' ' || coalesce(umd, '') || ' ' || coalesce(jb, '')) AS lot_query,
             CASE WHEN trim(road_address) <> '' AND lower(trim(road_address)) <> 'nan'
                  THEN trim(coalesce(sgg, '') || ' ' || trim(road_address)) END AS road_query
      FROM (
        SELECT *, split_part(address_key, '_', 1) AS sgg,
               CASE WHEN length(address_key) - length(replace(address_key, '_', '')) >= 1
                    THEN split_part(address_key, '_', 2) END AS umd,
               CASE WHEN length(address_key) - length(replace(address_key, '_', '')) >= 2
                    THEN substr(address_key, length(split_part(address_key, '_', 1)) + length(split_part(address_key, '_', 2)) + 3) END AS jb
        FROM register_current)) a
    LEFT JOIN geo_answers l ON l.kind = 'address' AND l.query = a.lot_query
    LEFT JOIN geo_answers r ON r.kind = 'road' AND r.query = a.road_query))
LEFT JOIN reverse_answers v ON code IS NULL AND v.q_lng = own_lng AND v.q_lat = own_lat
