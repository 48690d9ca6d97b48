SELECT p.id, p.name, p.category, CAST(SUM(l.quantity_sold) AS BIGINT) AS total_sold
FROM ledger l JOIN products p ON p.uuid = l.product_uuid
WHERE l.quantity_sold > 0
GROUP BY p.id, p.name, p.category
