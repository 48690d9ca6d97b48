WITH refs AS (SELECT DISTINCT trim(id, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS ref FROM product_uploads WHERE id IS NOT NULL),
per_id AS (SELECT id, MIN(uuid) AS uuid, COUNT(*) AS matches FROM products GROUP BY id)
SELECT r.ref, p.uuid, CAST(COALESCE(p.matches, 0) AS BIGINT) AS matches
FROM refs r LEFT JOIN per_id p ON p.id = r.ref
