WITH c AS (SELECT category, COUNT(*) AS products, trim(category, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS spelling
           FROM products WHERE category IS NOT NULL GROUP BY category),
s AS (SELECT spelling, lower(spelling) AS key, SUM(products) AS total FROM c GROUP BY spelling),
b AS (SELECT key, spelling AS unified FROM s QUALIFY row_number() OVER (PARTITION BY key ORDER BY total DESC, spelling) = 1)
SELECT category, unified, CAST(products AS BIGINT) AS products FROM c JOIN b ON b.key = lower(c.spelling)
