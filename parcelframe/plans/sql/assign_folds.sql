-- uses: training_set
SELECT src_file, item_pos,
       CAST(('0x' || substr(md5(src_file || ':' || CAST(item_pos AS VARCHAR)), 1, 8))::BIGINT % 5 AS INTEGER) AS fold
FROM training_set
