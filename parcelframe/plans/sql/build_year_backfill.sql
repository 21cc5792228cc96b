-- uses: training_set, geo_answers
SELECT d.src_file, d.item_pos, d.address_key,
       CASE WHEN NOT usable THEN 'SKIPPED' WHEN NOT coalesce(g.found, false) THEN 'FAILED_GEOCODE'
            WHEN g.umd_cd IS NULL THEN 'FAILED_UMD_CD' ELSE 'SUCCESS' END AS status,
       d.buildYear,
       CASE WHEN g.umd_cd IS NOT NULL AND g.found AND usable AND ty.y IS NOT NULL THEN CAST(ty.y AS VARCHAR)
            ELSE d.buildYear END AS build_year,
       coalesce(g.found AND g.umd_cd IS NOT NULL AND usable AND ty.y IS NOT NULL, false) AS filled
FROM (
  SELECT *, sggNm || '_' || umdNm || '_' || jibun AS address_key,
         coalesce(trim(sggNm), '') <> '' AND coalesce(trim(umdNm), '') <> '' AND coalesce(trim(jibun), '') <> '' AS usable,
         trim(coalesce(sggNm, '') || ' ' || coalesce(umdNm, '') || ' ' || coalesce(jibun, '')) AS lot_query,
         CASE WHEN length(m0) < 4 THEN lpad(m0, 4, '0') ELSE m0 END AS bun,
         CASE WHEN length(s0) < 4 THEN lpad(s0, 4, '0') ELSE s0 END AS ji
  FROM (SELECT *, CASE WHEN trim(jibun) <> '' THEN trim(split_part(trim(jibun), '-', 1)) END AS m0,
                  CASE WHEN trim(jibun) <> '' THEN coalesce(nullif(trim(split_part(trim(jibun), '-', 2)), ''), '') END AS s0
        FROM training_set
        WHERE buildYear IS NULL OR trim(buildYear) = '' OR trim(buildYear) = '0')) d
LEFT JOIN geo_answers g ON g.kind = 'address' AND g.query = d.lot_query AND d.usable
LEFT JOIN (
  SELECT sigunguCd, bjdongCd, bun, ji,
         arg_min_null(CASE WHEN trim(useAprDay) <> '' AND length(useAprDay) >= 4
                      THEN try_cast(substr(useAprDay, 1, 4) AS INTEGER) END, (pos, title_pk)) AS y
  FROM register_titles GROUP BY ALL) ty
  ON ty.sigunguCd = d.sggCd AND ty.bjdongCd = g.umd_cd AND ty.bun = d.bun AND ty.ji = d.ji
