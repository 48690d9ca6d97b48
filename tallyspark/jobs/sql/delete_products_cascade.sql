SELECT p.uuid, CAST(COUNT(l.uuid) AS BIGINT) AS ledger_rows
FROM products p LEFT JOIN ledger l ON l.product_uuid = p.uuid
WHERE p.category = 'clearance'
GROUP BY p.uuid
