WITH r AS (
  SELECT upload_id, row_no, id, name, category,
         CASE WHEN id IS NULL OR id = '' OR name IS NULL OR name = '' OR category IS NULL OR category = ''
                   OR regexp_matches(trim(lower(name), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), '\p{Lu}') THEN 'refused' ELSE 'added' END AS status
  FROM product_uploads
)
SELECT upload_id, row_no, status,
       CASE WHEN status = 'added' THEN trim(id, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) END AS id,
       CASE WHEN status = 'added' THEN trim(lower(name), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) END AS name,
       CASE WHEN status = 'added' THEN category END AS category,
       CASE WHEN status = 'added' THEN 0 END::INTEGER AS stock
FROM r
