WITH e AS (SELECT DISTINCT product_uuid, seq, new_id, new_name, new_category, new_stock FROM product_edits),
j AS (
  SELECT e.*, p.id AS id0, p.name AS name0, p.category AS cat0, p.stock AS stock0,
         CASE WHEN p.uuid IS NULL THEN 'not_found'
              WHEN e.new_stock < 0 THEN 'invalid_stock'
              WHEN NOT ((e.new_id IS NOT NULL AND e.new_id <> '') OR (e.new_name IS NOT NULL AND e.new_name <> '') OR (e.new_category IS NOT NULL AND e.new_category <> '')
                        OR e.new_stock IS NOT NULL) THEN 'no_changes'
              ELSE 'ok' END AS status
  FROM e LEFT JOIN products p ON p.uuid = e.product_uuid
),
s AS (
  SELECT *,
         CASE WHEN status = 'ok' AND (new_id IS NOT NULL AND new_id <> '') THEN trim(new_id, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) END AS set_id,
         CASE WHEN status = 'ok' AND (new_name IS NOT NULL AND new_name <> '') THEN trim(lower(new_name), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) END AS set_name,
         CASE WHEN status = 'ok' AND (new_category IS NOT NULL AND new_category <> '') THEN trim(new_category, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) END AS set_cat,
         CASE WHEN status = 'ok' THEN new_stock END AS set_stock
  FROM j
)
SELECT product_uuid, seq, status,
       CASE WHEN status <> 'not_found' THEN COALESCE(last_value(set_id IGNORE NULLS) OVER w, id0) END AS id,
       CASE WHEN status <> 'not_found' THEN COALESCE(last_value(set_name IGNORE NULLS) OVER w, name0) END AS name,
       CASE WHEN status <> 'not_found' THEN COALESCE(last_value(set_cat IGNORE NULLS) OVER w, cat0) END AS category,
       CAST(CASE WHEN status <> 'not_found' THEN COALESCE(last_value(set_stock IGNORE NULLS) OVER w, stock0) END AS INTEGER) AS stock
FROM s
WINDOW w AS (PARTITION BY product_uuid ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
