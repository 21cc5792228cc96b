-- uses: base_dataset
SELECT sgg_key, deal_ym, count(*) AS n_deals, count(adjusted_price_per_m2) AS n_priced,
       median(adjusted_price_per_m2) AS median_price, sum(deal_amount) AS total_amount
FROM base_dataset WHERE sgg_key IS NOT NULL
GROUP BY sgg_key, deal_ym
