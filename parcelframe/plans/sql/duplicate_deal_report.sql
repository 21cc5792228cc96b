-- uses: typed_deals
SELECT r.sggCd, r.n_rows, r.n_rows - e.n_distinct AS n_exact_dupes,
       coalesce(k.n_kept, 0) - coalesce(d.n_keys, 0) AS n_key_dupes
FROM (SELECT sggCd, count(*) AS n_rows FROM deals GROUP BY sggCd) r
LEFT JOIN (SELECT sggCd, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM deals) GROUP BY sggCd) e USING (sggCd)
LEFT JOIN (SELECT sggCd, count(*) AS n_kept FROM typed_deals GROUP BY sggCd) k USING (sggCd)
LEFT JOIN (SELECT sggCd, count(*) AS n_keys FROM (
             SELECT DISTINCT sggCd, umdNm, jibun, deal_amount, building_ar, dealYear, dealMonth, dealDay FROM typed_deals)
           GROUP BY sggCd) d USING (sggCd)
