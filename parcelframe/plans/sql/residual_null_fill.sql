-- uses: final
SELECT src_file, item_pos, coalesce(bcRat, 0) AS bcRat, coalesce(vlRat, 0) AS vlRat, coalesce(strct, 'Unknown') AS strct,
       coalesce(umd_encoded, 0) AS umd_encoded
FROM final
