WITH s AS (
SELECT p.id, p.name, p.category, p.stock AS current_stock,
       CAST(SUM(l.quantity_added) AS BIGINT) AS total_added
FROM ledger l JOIN products p ON p.uuid = l.product_uuid
WHERE l.quantity_added > 0
GROUP BY p.id, p.name, p.category, p.stock
)
SELECT category, CAST(COALESCE(SUM(total_added), 0) AS BIGINT) AS total_added
FROM s WHERE category IS NOT NULL GROUP BY category
