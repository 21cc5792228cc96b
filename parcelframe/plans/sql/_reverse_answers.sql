reverse_answers AS (
  SELECT q_lng, q_lat, umd_cd
  FROM (
    SELECT *, row_number() OVER (PARTITION BY q_lng, q_lat
                                 ORDER BY umd_cd IS NOT NULL DESC, fetched_at DESC, query_id DESC) AS rn
    FROM (
      SELECT query_id, fetched_at,
             CASE WHEN isfinite(try_cast(trim(split_part(query, ',', 1)) AS DOUBLE))
                  THEN try_cast(trim(split_part(query, ',', 1)) AS DOUBLE) END AS q_lng,
             CASE WHEN isfinite(try_cast(trim(split_part(query, ',', 2)) AS DOUBLE))
                  THEN try_cast(trim(split_part(query, ',', 2)) AS DOUBLE) END AS q_lat,
             CASE WHEN length(b_code) = 10 THEN substr(b_code, 6, 5) END AS umd_cd
      FROM (
        SELECT query_id, fetched_at, query,
          CASE WHEN json_valid(body) AND json_type(body, '$.documents') = 'ARRAY'
               THEN list_filter(from_json(json_extract(body, '$.documents'), '[{"region_type": "VARCHAR", "code": "VARCHAR"}]'),
                                lambda d: d.region_type = 'B')[1].code END AS b_code
        FROM geo_responses WHERE kind = 'reverse'))
    WHERE q_lng IS NOT NULL AND q_lat IS NOT NULL)
  WHERE rn = 1
)
