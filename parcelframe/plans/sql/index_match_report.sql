-- uses: base_dataset
SELECT sggNm, deal_ym, count(*) AS n_deals,
       count(*) FILTER (WHERE land_index IS NULL) AS n_no_month,
       count(*) FILTER (WHERE latest_index IS NULL) AS n_no_base
FROM base_dataset
GROUP BY sggNm, deal_ym
HAVING count(*) FILTER (WHERE land_index IS NULL) + count(*) FILTER (WHERE latest_index IS NULL) > 0
