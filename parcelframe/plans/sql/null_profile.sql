SELECT 'src_file' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE src_file IS NULL) AS n_null, count(*) FILTER (WHERE src_file IS NOT NULL AND trim(src_file) = '') AS n_blank FROM deals
UNION ALL
SELECT 'item_pos' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE item_pos IS NULL) AS n_null, 0::BIGINT AS n_blank FROM deals
UNION ALL
SELECT 'sggCd' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE sggCd IS NULL) AS n_null, count(*) FILTER (WHERE sggCd IS NOT NULL AND trim(sggCd) = '') AS n_blank FROM deals
UNION ALL
SELECT 'sggNm' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE sggNm IS NULL) AS n_null, count(*) FILTER (WHERE sggNm IS NOT NULL AND trim(sggNm) = '') AS n_blank FROM deals
UNION ALL
SELECT 'umdNm' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE umdNm IS NULL) AS n_null, count(*) FILTER (WHERE umdNm IS NOT NULL AND trim(umdNm) = '') AS n_blank FROM deals
UNION ALL
SELECT 'jibun' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE jibun IS NULL) AS n_null, count(*) FILTER (WHERE jibun IS NOT NULL AND trim(jibun) = '') AS n_blank FROM deals
UNION ALL
SELECT 'dealAmount' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE dealAmount IS NULL) AS n_null, count(*) FILTER (WHERE dealAmount IS NOT NULL AND trim(dealAmount) = '') AS n_blank FROM deals
UNION ALL
SELECT 'buildingAr' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE buildingAr IS NULL) AS n_null, count(*) FILTER (WHERE buildingAr IS NOT NULL AND trim(buildingAr) = '') AS n_blank FROM deals
UNION ALL
SELECT 'plottageAr' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE plottageAr IS NULL) AS n_null, count(*) FILTER (WHERE plottageAr IS NOT NULL AND trim(plottageAr) = '') AS n_blank FROM deals
UNION ALL
SELECT 'dealYear' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE dealYear IS NULL) AS n_null, count(*) FILTER (WHERE dealYear IS NOT NULL AND trim(dealYear) = '') AS n_blank FROM deals
UNION ALL
SELECT 'dealMonth' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE dealMonth IS NULL) AS n_null, count(*) FILTER (WHERE dealMonth IS NOT NULL AND trim(dealMonth) = '') AS n_blank FROM deals
UNION ALL
SELECT 'dealDay' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE dealDay IS NULL) AS n_null, count(*) FILTER (WHERE dealDay IS NOT NULL AND trim(dealDay) = '') AS n_blank FROM deals
UNION ALL
SELECT 'cdealType' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE cdealType IS NULL) AS n_null, count(*) FILTER (WHERE cdealType IS NOT NULL AND trim(cdealType) = '') AS n_blank FROM deals
UNION ALL
SELECT 'buildYear' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE buildYear IS NULL) AS n_null, count(*) FILTER (WHERE buildYear IS NOT NULL AND trim(buildYear) = '') AS n_blank FROM deals
UNION ALL
SELECT 'floor' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE floor IS NULL) AS n_null, count(*) FILTER (WHERE floor IS NOT NULL AND trim(floor) = '') AS n_blank FROM deals
UNION ALL
SELECT 'buildingType' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE buildingType IS NULL) AS n_null, count(*) FILTER (WHERE buildingType IS NOT NULL AND trim(buildingType) = '') AS n_blank FROM deals
UNION ALL
SELECT 'buildingUse' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE buildingUse IS NULL) AS n_null, count(*) FILTER (WHERE buildingUse IS NOT NULL AND trim(buildingUse) = '') AS n_blank FROM deals
UNION ALL
SELECT 'landUse' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE landUse IS NULL) AS n_null, count(*) FILTER (WHERE landUse IS NOT NULL AND trim(landUse) = '') AS n_blank FROM deals
UNION ALL
SELECT 'buyerGbn' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE buyerGbn IS NULL) AS n_null, count(*) FILTER (WHERE buyerGbn IS NOT NULL AND trim(buyerGbn) = '') AS n_blank FROM deals
UNION ALL
SELECT 'slerGbn' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE slerGbn IS NULL) AS n_null, count(*) FILTER (WHERE slerGbn IS NOT NULL AND trim(slerGbn) = '') AS n_blank FROM deals
UNION ALL
SELECT 'dealingGbn' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE dealingGbn IS NULL) AS n_null, count(*) FILTER (WHERE dealingGbn IS NOT NULL AND trim(dealingGbn) = '') AS n_blank FROM deals
UNION ALL
SELECT 'estateAgentSggNm' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE estateAgentSggNm IS NULL) AS n_null, count(*) FILTER (WHERE estateAgentSggNm IS NOT NULL AND trim(estateAgentSggNm) = '') AS n_blank FROM deals
UNION ALL
SELECT 'collected_at' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE collected_at IS NULL) AS n_null, 0::BIGINT AS n_blank FROM deals
