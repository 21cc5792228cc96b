-- uses: priced
oof AS (
  SELECT p.src_file, p.item_pos,
         exp(coalesce(
           (SELECT avg(ln(1 + b.adjusted_price_per_m2)) FROM priced b WHERE b.umdNm = p.umdNm AND b.fold <> p.fold),
           (SELECT median(ln(1 + adjusted_price_per_m2)) FROM priced))) - 1 AS umd_encoded_oof
  FROM priced p
)
