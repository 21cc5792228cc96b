SELECT title_pk,
  CASE WHEN trim(useAprDay) <> '' AND length(useAprDay) >= 4 THEN try_cast(substr(useAprDay, 1, 4) AS INTEGER) END AS build_year,
  round_even(CASE WHEN isfinite(try_cast(trim(platArea) AS DOUBLE)) THEN try_cast(trim(platArea) AS DOUBLE) END * 100, 0) / 100 AS plat_area,
  CAST(CASE WHEN (NOT (indrAutoUtcnt IS NULL OR indrAutoUtcnt = '') AND NOT regexp_full_match(trim(indrAutoUtcnt), '[+-]?[0-9]+'))
              OR (NOT (indrMechUtcnt IS NULL OR indrMechUtcnt = '') AND NOT regexp_full_match(trim(indrMechUtcnt), '[+-]?[0-9]+'))
              OR (NOT (oudrAutoUtcnt IS NULL OR oudrAutoUtcnt = '') AND NOT regexp_full_match(trim(oudrAutoUtcnt), '[+-]?[0-9]+'))
              OR (NOT (oudrMechUtcnt IS NULL OR oudrMechUtcnt = '') AND NOT regexp_full_match(trim(oudrMechUtcnt), '[+-]?[0-9]+'))
            THEN 0
            ELSE coalesce(try_cast(trim(nullif(indrAutoUtcnt, '')) AS INTEGER), 0)
               + coalesce(try_cast(trim(nullif(indrMechUtcnt, '')) AS INTEGER), 0)
               + coalesce(try_cast(trim(nullif(oudrAutoUtcnt, '')) AS INTEGER), 0)
               + coalesce(try_cast(trim(nullif(oudrMechUtcnt, '')) AS INTEGER), 0) END AS INTEGER) AS parking_total,
  CASE WHEN try_cast(trim(bcRat) AS DOUBLE) > 0 AND isfinite(try_cast(trim(bcRat) AS DOUBLE)) THEN try_cast(trim(bcRat) AS DOUBLE) END AS bc_rat,
  CASE WHEN try_cast(trim(vlRat) AS DOUBLE) > 0 AND isfinite(try_cast(trim(vlRat) AS DOUBLE)) THEN try_cast(trim(vlRat) AS DOUBLE) END AS vl_rat,
  CASE WHEN trim(strctCdNm) <> '' THEN strctCdNm END AS strct,
  coalesce(violBldYn IN ('1', 'Y', 'y', 'True'), false) OR coalesce(contains(violBldMsg, '위반'), false) AS is_violation
FROM register_titles
