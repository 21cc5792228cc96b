-- uses: training_set
WITH lu AS (
  SELECT umdNm, arg_min(landUse, (-n, landUse)) AS m FROM (
    SELECT umdNm, landUse, count(*) AS n FROM training_set
    WHERE umdNm IS NOT NULL AND landUse IS NOT NULL GROUP BY ALL) GROUP BY umdNm
), bu AS (
  SELECT umdNm, arg_min(buildingUse, (-n, buildingUse)) AS m FROM (
    SELECT umdNm, buildingUse, count(*) AS n FROM training_set
    WHERE umdNm IS NOT NULL AND buildingUse IS NOT NULL GROUP BY ALL) GROUP BY umdNm
), glu AS (
  SELECT arg_min(landUse, (-n, landUse)) AS m FROM (
    SELECT landUse, count(*) AS n FROM training_set WHERE landUse IS NOT NULL GROUP BY ALL)
), gbu AS (
  SELECT arg_min(buildingUse, (-n, buildingUse)) AS m FROM (
    SELECT buildingUse, count(*) AS n FROM training_set WHERE buildingUse IS NOT NULL GROUP BY ALL)
)
SELECT t.src_file, t.item_pos,
       coalesce(t.landUse, lu.m, (SELECT m FROM glu)) AS landUse,
       coalesce(t.buildingUse, bu.m, (SELECT m FROM gbu)) AS buildingUse
FROM training_set t LEFT JOIN lu USING (umdNm) LEFT JOIN bu USING (umdNm)
