-- uses: masked
WITH r AS (
  SELECT *,
    CASE WHEN building_ar + pubuse_ar <> 0 THEN building_ar / (building_ar + pubuse_ar) END AS share,
    CASE WHEN building_ar <> 0 THEN parking_count / building_ar END AS ratio
  FROM masked
), g AS (
  SELECT umdNm, buildingUse, avg(share) AS gs, avg(ratio) AS gr FROM r
  WHERE umdNm IS NOT NULL AND buildingUse IS NOT NULL GROUP BY ALL
), a AS (SELECT avg(share) AS s, avg(ratio) AS r FROM r)
SELECT src_file, item_pos,
  round_even(coalesce(pubuse_ar, CASE WHEN s <> 0 THEN building_ar * (1.0 / s - 1) END) * 100, 0) / 100 AS pubuse_ar,
  round_even(coalesce(CAST(parking_count AS DOUBLE), building_ar * rr) * 100, 0) / 100 AS parking
FROM (
  SELECT r.*, least(coalesce(g.gs, a.s), 0.99) AS s, coalesce(g.gr, a.r) AS rr
  FROM r LEFT JOIN g USING (umdNm, buildingUse) CROSS JOIN a)
