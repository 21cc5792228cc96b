-- uses: training_set
common_area AS (
  SELECT t.src_file, t.item_pos, m.unit_pk,
         CASE WHEN m.unit_pk IS NOT NULL THEN round_even(coalesce(c.s, 0.0) * 100, 0) / 100 ELSE 0.0 END AS pubuse_ar
  FROM training_set t
  LEFT JOIN (
    SELECT src_file, item_pos, arg_min(mgmBldrgstPk, (pos, mgmBldrgstPk)) AS unit_pk
    FROM (
      SELECT src_file, item_pos, sggCd, building_ar, trim(floor) AS fl,
             CASE WHEN length(m0) < 4 THEN lpad(m0, 4, '0') ELSE m0 END AS bun,
             CASE WHEN length(s0) < 4 THEN lpad(s0, 4, '0') ELSE s0 END AS ji
      FROM (SELECT *, CASE WHEN trim(jibun) <> '' THEN trim(split_part(trim(jibun), '-', 1)) END AS m0,
                      CASE WHEN trim(jibun) <> '' THEN trim(split_part(trim(jibun), '-', 2)) END AS s0
            FROM training_set WHERE buildingType = '집합')) d
    JOIN (SELECT DISTINCT ON (mgmBldrgstPk, pos) * FROM register_units) u
      ON u.exposPubuseGbCd = '1' AND u.sigunguCd = d.sggCd AND u.bun = d.bun AND u.ji = d.ji AND u.flrNo = d.fl
     AND abs(CASE WHEN isfinite(try_cast(trim(u.area) AS DOUBLE)) THEN try_cast(trim(u.area) AS DOUBLE) END - d.building_ar) < 0.5
    GROUP BY src_file, item_pos) m
    ON t.src_file = m.src_file AND t.item_pos = m.item_pos
  LEFT JOIN (
    SELECT mgmBldrgstPk, sum(CASE WHEN isfinite(try_cast(trim(area) AS DOUBLE)) THEN try_cast(trim(area) AS DOUBLE) END) AS s
    FROM (SELECT DISTINCT ON (mgmBldrgstPk, pos) * FROM register_units) WHERE exposPubuseGbCd = '2'
    GROUP BY mgmBldrgstPk) c ON c.mgmBldrgstPk = m.unit_pk
)
