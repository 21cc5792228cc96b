SELECT query_id, query, b_code, CASE WHEN length(b_code) = 10 THEN substr(b_code, 6, 5) END AS umd_cd
FROM (
  SELECT query_id, query,
    CASE WHEN json_valid(body) AND json_type(body, '$.documents') = 'ARRAY'
         THEN list_filter(from_json(json_extract(body, '$.documents'), '[{"region_type": "VARCHAR", "code": "VARCHAR"}]'),
                          lambda d: d.region_type = 'B')[1].code END AS b_code
  FROM geo_responses WHERE kind = 'reverse')
