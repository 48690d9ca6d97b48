SELECT 'products' AS table_name, 'missing_value' AS rule, COUNT(*) AS failed_rows
FROM products WHERE uuid IS NULL OR id IS NULL OR name IS NULL
UNION ALL SELECT 'products', 'repeated_key', COUNT(*) FROM products WHERE uuid IN (SELECT uuid FROM products GROUP BY uuid HAVING COUNT(*) > 1)
UNION ALL SELECT 'products', 'uppercase_name', COUNT(*) FROM products WHERE regexp_matches(name, '[\p{Lu}]')
UNION ALL SELECT 'products', 'negative_stock', COUNT(*) FROM products WHERE stock < 0
UNION ALL SELECT 'ledger', 'missing_value', COUNT(*) FROM ledger WHERE uuid IS NULL
UNION ALL SELECT 'ledger', 'repeated_key', COUNT(*) FROM ledger WHERE uuid IN (SELECT uuid FROM ledger GROUP BY uuid HAVING COUNT(*) > 1)
UNION ALL SELECT 'ledger', 'unknown_product', COUNT(*) FROM ledger l WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.uuid = l.product_uuid)
UNION ALL SELECT 'ledger', 'stale_copy', COUNT(*) FROM ledger l WHERE EXISTS (SELECT 1 FROM products p WHERE p.uuid = l.product_uuid)
  AND NOT EXISTS (SELECT 1 FROM products p WHERE p.uuid = l.product_uuid AND p.id IS NOT DISTINCT FROM l.product_id AND p.name IS NOT DISTINCT FROM l.product_name)
UNION ALL SELECT 'ledger', 'invalid_quantity', COUNT(*) FROM ledger
WHERE NOT COALESCE((quantity_added >= 1 AND quantity_sold = 0) OR (quantity_sold >= 1 AND quantity_added = 0), FALSE)
