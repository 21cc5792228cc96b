register_current AS (
  SELECT r.* EXCLUDE (rn), a.n_attempts
  FROM (SELECT *, row_number() OVER (
          PARTITION BY address_key
          ORDER BY updated_at DESC, (status = 'SUCCESS') DESC, status DESC, buildYear DESC, plottageAr DESC,
                   parkingCount DESC, buildingName DESC, lat DESC, lng DESC, road_address DESC) AS rn
        FROM address_cache) r
  JOIN (SELECT address_key, count(*) AS n_attempts FROM address_cache GROUP BY address_key) a USING (address_key)
  WHERE rn = 1
)
