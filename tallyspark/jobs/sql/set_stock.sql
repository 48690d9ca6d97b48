WITH lv AS (
  SELECT product_uuid, arg_max(new_stock, seq) AS lvl FROM product_edits
  WHERE new_stock IS NOT NULL AND new_stock >= 0 GROUP BY product_uuid
)
SELECT p.uuid, p.stock AS stock_before, CAST(COALESCE(lv.lvl, p.stock) AS INTEGER) AS stock
FROM products p LEFT JOIN lv ON lv.product_uuid = p.uuid
