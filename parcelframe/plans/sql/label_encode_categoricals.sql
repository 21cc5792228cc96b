-- uses: training_set
WITH bu AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code
            FROM (SELECT DISTINCT buildingUse AS v FROM training_set WHERE buildingUse IS NOT NULL)),
     lu AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code
            FROM (SELECT DISTINCT landUse AS v FROM training_set WHERE landUse IS NOT NULL)),
     byr AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code
            FROM (SELECT DISTINCT buyerGbn AS v FROM training_set WHERE buyerGbn IS NOT NULL))
SELECT t.src_file, t.item_pos,
       coalesce(bu.code, -1) AS building_use_code,
       coalesce(lu.code, -1) AS land_use_code,
       coalesce(byr.code, -1) AS buyer_code
FROM training_set t
LEFT JOIN bu ON t.buildingUse = bu.v
LEFT JOIN lu ON t.landUse = lu.v
LEFT JOIN byr ON t.buyerGbn = byr.v
