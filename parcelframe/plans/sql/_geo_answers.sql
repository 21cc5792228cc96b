geo_answers AS (
  SELECT kind, query, found, umd_cd, lat, lng, road_address
  FROM (
    SELECT p.*, row_number() OVER (PARTITION BY kind, query ORDER BY found DESC, fetched_at DESC, query_id DESC) AS rn
    FROM (
      SELECT query_id, fetched_at, kind, query, d IS NOT NULL AS found,
             CASE WHEN length(json_extract_string(d, '$.address.b_code')) = 10
                  THEN substr(json_extract_string(d, '$.address.b_code'), 6, 5) END AS umd_cd,
             CASE WHEN isfinite(try_cast(trim(json_extract_string(d, '$.y')) AS DOUBLE))
                  THEN try_cast(trim(json_extract_string(d, '$.y')) AS DOUBLE) END AS lat,
             CASE WHEN isfinite(try_cast(trim(json_extract_string(d, '$.x')) AS DOUBLE))
                  THEN try_cast(trim(json_extract_string(d, '$.x')) AS DOUBLE) END AS lng,
             json_extract_string(d, '$.road_address.address_name') AS road_address
      FROM (SELECT query_id, fetched_at, kind, query,
                   CASE WHEN json_valid(body) AND json_type(body, '$.documents') = 'ARRAY'
                        THEN json_extract(body, '$.documents[0]') END AS d
            FROM geo_responses WHERE kind IN ('address', 'road'))) p)
  WHERE rn = 1
)
