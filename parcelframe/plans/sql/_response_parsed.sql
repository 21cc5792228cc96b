response_parsed AS (
  SELECT r.*,
    p.kind, p.raw_code, p.items,
    CASE WHEN p.kind = 'xml' AND p.raw_code IN ('00', '000') THEN true
         WHEN p.kind = 'json' AND p.raw_code IN ('00', '000') AND p.items IS NOT NULL THEN true
         ELSE false END AS parsed_ok
  FROM deal_responses r
  JOIN (
    SELECT response_id, kind,
      CASE WHEN kind = 'json' AND json_valid(body) THEN json_extract_string(body, '$.resultCode')
           WHEN kind = 'xml' AND xml_ok THEN regexp_extract(body, '(?s)<header>.*?<resultCode>(.*?)</resultCode>', 1)
      END AS raw_code,
      CASE WHEN kind = 'json' AND json_valid(body) AND json_type(body, '$.items') = 'ARRAY'
             THEN from_json(json_extract(body, '$.items'), '[{"sggCd": "VARCHAR", "sggNm": "VARCHAR", "umdNm": "VARCHAR", "jibun": "VARCHAR", "dealAmount": "VARCHAR", "buildingAr": "VARCHAR", "plottageAr": "VARCHAR", "dealYear": "VARCHAR", "dealMonth": "VARCHAR", "dealDay": "VARCHAR", "cdealType": "VARCHAR", "buildYear": "VARCHAR", "floor": "VARCHAR", "buildingType": "VARCHAR", "buildingUse": "VARCHAR", "landUse": "VARCHAR", "buyerGbn": "VARCHAR", "slerGbn": "VARCHAR", "dealingGbn": "VARCHAR", "estateAgentSggNm": "VARCHAR"}]')
           WHEN kind = 'xml' AND xml_ok
             THEN CASE WHEN len(regexp_extract_all(body, '(?s)<item>(.*?)</item>', 1)) > 0
                       THEN list_transform(regexp_extract_all(body, '(?s)<item>(.*?)</item>', 1), lambda x: {
           'sggCd': CASE WHEN contains(x, '<sggCd>') THEN regexp_extract(x, '<sggCd>(.*?)</sggCd>', 1) END,
           'sggNm': CASE WHEN contains(x, '<sggNm>') THEN regexp_extract(x, '<sggNm>(.*?)</sggNm>', 1) END,
           'umdNm': CASE WHEN contains(x, '<umdNm>') THEN regexp_extract(x, '<umdNm>(.*?)</umdNm>', 1) END,
           'jibun': CASE WHEN contains(x, '<jibun>') THEN regexp_extract(x, '<jibun>(.*?)</jibun>', 1) END,
           'dealAmount': CASE WHEN contains(x, '<dealAmount>') THEN regexp_extract(x, '<dealAmount>(.*?)</dealAmount>', 1) END,
           'buildingAr': CASE WHEN contains(x, '<buildingAr>') THEN regexp_extract(x, '<buildingAr>(.*?)</buildingAr>', 1) END,
           'plottageAr': CASE WHEN contains(x, '<plottageAr>') THEN regexp_extract(x, '<plottageAr>(.*?)</plottageAr>', 1) END,
           'dealYear': CASE WHEN contains(x, '<dealYear>') THEN regexp_extract(x, '<dealYear>(.*?)</dealYear>', 1) END,
           'dealMonth': CASE WHEN contains(x, '<dealMonth>') THEN regexp_extract(x, '<dealMonth>(.*?)</dealMonth>', 1) END,
           'dealDay': CASE WHEN contains(x, '<dealDay>') THEN regexp_extract(x, '<dealDay>(.*?)</dealDay>', 1) END,
           'cdealType': CASE WHEN contains(x, '<cdealType>') THEN regexp_extract(x, '<cdealType>(.*?)</cdealType>', 1) END,
           'buildYear': CASE WHEN contains(x, '<buildYear>') THEN regexp_extract(x, '<buildYear>(.*?)</buildYear>', 1) END,
           'floor': CASE WHEN contains(x, '<floor>') THEN regexp_extract(x, '<floor>(.*?)</floor>', 1) END,
           'buildingType': CASE WHEN contains(x, '<buildingType>') THEN regexp_extract(x, '<buildingType>(.*?)</buildingType>', 1) END,
           'buildingUse': CASE WHEN contains(x, '<buildingUse>') THEN regexp_extract(x, '<buildingUse>(.*?)</buildingUse>', 1) END,
           'landUse': CASE WHEN contains(x, '<landUse>') THEN regexp_extract(x, '<landUse>(.*?)</landUse>', 1) END,
           'buyerGbn': CASE WHEN contains(x, '<buyerGbn>') THEN regexp_extract(x, '<buyerGbn>(.*?)</buyerGbn>', 1) END,
           'slerGbn': CASE WHEN contains(x, '<slerGbn>') THEN regexp_extract(x, '<slerGbn>(.*?)</slerGbn>', 1) END,
           'dealingGbn': CASE WHEN contains(x, '<dealingGbn>') THEN regexp_extract(x, '<dealingGbn>(.*?)</dealingGbn>', 1) END,
           'estateAgentSggNm': CASE WHEN contains(x, '<estateAgentSggNm>') THEN regexp_extract(x, '<estateAgentSggNm>(.*?)</estateAgentSggNm>', 1) END
           }) END
      END AS items
    FROM (
      SELECT response_id, body,
        CASE WHEN body LIKE '<?xml%' OR body LIKE '<response%' THEN 'xml'
             WHEN ltrim(body) LIKE '{%' THEN 'json' ELSE 'other' END AS kind,
        rtrim(body) LIKE '%</response>' AND contains(body, '<header>') AS xml_ok
      FROM deal_responses)
  ) p USING (response_id)
)
