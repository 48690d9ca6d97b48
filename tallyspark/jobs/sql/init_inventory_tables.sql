SELECT 'products' AS table_name, CAST(5 AS INTEGER) AS column_count, CAST(COUNT(*) AS BIGINT) AS row_count FROM products
UNION ALL
SELECT 'ledger', CAST(8 AS INTEGER), CAST(COUNT(*) AS BIGINT) FROM ledger
