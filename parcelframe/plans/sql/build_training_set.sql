-- uses: training_set
SELECT src_file, item_pos, sggCd, sggNm, umdNm, jibun, deal_amount, building_ar, dealYear, dealMonth, dealDay,
       deal_ym, buildingType, buildingUse, landUse, buyerGbn, slerGbn
FROM training_set
