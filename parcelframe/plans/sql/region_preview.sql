SELECT sggCd, sggNm, count(*) AS n_deals
FROM deals
WHERE sggNm IS NOT NULL AND regexp_matches(sggNm, '구$')
GROUP BY sggCd, sggNm
ORDER BY sggCd, sggNm
LIMIT 12
