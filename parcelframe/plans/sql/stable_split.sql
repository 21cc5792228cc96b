-- uses: training_set
SELECT src_file, item_pos,
       ('0x' || substr(md5(src_file || ':' || CAST(item_pos AS VARCHAR)), 1, 8))::BIGINT % 100 < 20 AS is_test
FROM training_set
