-- uses: response_parsed
recollected AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM response_parsed
    WHERE file_name <> 'collection_state.json' AND http_status = 200 AND parsed_ok
      AND NOT contains(body, 'LIMITED NUMBER OF SERVICE REQUESTS'))
  WHERE rn = 1
),
deals AS (
  SELECT src_file, item_pos, sggCd, sggNm, umdNm, jibun, dealAmount, buildingAr, plottageAr, dealYear, dealMonth, dealDay,
         cdealType, buildYear, floor, buildingType, buildingUse, landUse, buyerGbn, slerGbn, dealingGbn, estateAgentSggNm,
         collected_at
  FROM main.deals WHERE string_split(src_file, '/')[-1] NOT IN (SELECT file_name FROM recollected)
  UNION ALL
  SELECT file_name, CAST(u.item_pos AS INTEGER), u.item.sggCd, u.item.sggNm, u.item.umdNm, u.item.jibun, u.item.dealAmount,
         u.item.buildingAr, u.item.plottageAr, u.item.dealYear, u.item.dealMonth, u.item.dealDay, u.item.cdealType,
         u.item.buildYear, u.item.floor, u.item.buildingType, u.item.buildingUse, u.item.landUse, u.item.buyerGbn,
         u.item.slerGbn, u.item.dealingGbn, u.item.estateAgentSggNm, fetched_at
  FROM recollected w, LATERAL (SELECT unnest(w.items) AS item, generate_subscripts(w.items, 1) - 1 AS item_pos) u
)
