-- uses: response_parsed
WITH months AS (
  SELECT strftime(m, '%Y%m') AS deal_ym
  FROM (SELECT unnest(generate_series(DATE '2025-10-01', DATE '2026-03-01', INTERVAL 1 MONTH)) AS m)
), grid AS (
  SELECT r.sgg_cd || '_' || m.deal_ym AS task_id, r.sgg_cd, m.deal_ym, r.list_pos
  FROM regions r, months m
), done AS (
  SELECT task_id FROM response_parsed
  WHERE file_name <> 'collection_state.json' AND http_status = 200 AND parsed_ok
    AND NOT contains(body, 'LIMITED NUMBER OF SERVICE REQUESTS')
  UNION
  SELECT unnest(from_json(json_extract(body, '$.completed'), '["VARCHAR"]')) AS task_id
  FROM (SELECT body FROM deal_responses WHERE file_name = 'collection_state.json'
        ORDER BY fetched_at DESC, response_id DESC LIMIT 1)
)
SELECT task_id, sgg_cd, deal_ym, list_pos FROM grid WHERE task_id NOT IN (SELECT task_id FROM done WHERE task_id IS NOT NULL)
