-- uses: response_parsed
response_items AS (
  SELECT w.response_id, CAST(u.item_pos AS INTEGER) AS item_pos, w.task_id, w.fetched_at,
         u.item.sggCd AS sggCd, u.item.sggNm AS sggNm, u.item.umdNm AS umdNm, u.item.jibun AS jibun, u.item.dealAmount AS dealAmount, u.item.buildingAr AS buildingAr, u.item.plottageAr AS plottageAr, u.item.dealYear AS dealYear, u.item.dealMonth AS dealMonth, u.item.dealDay AS dealDay, u.item.cdealType AS cdealType, u.item.buildYear AS buildYear, u.item.floor AS floor, u.item.buildingType AS buildingType, u.item.buildingUse AS buildingUse, u.item.landUse AS landUse, u.item.buyerGbn AS buyerGbn, u.item.slerGbn AS slerGbn, u.item.dealingGbn AS dealingGbn, u.item.estateAgentSggNm AS estateAgentSggNm
  FROM (
    SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY fetched_at DESC, response_id DESC) AS rn
      FROM response_parsed
      WHERE file_name <> 'collection_state.json' AND http_status = 200 AND parsed_ok
        AND NOT contains(body, 'LIMITED NUMBER OF SERVICE REQUESTS'))
    WHERE rn = 1) w,
  LATERAL (SELECT unnest(w.items) AS item, generate_subscripts(w.items, 1) - 1 AS item_pos) u
)
