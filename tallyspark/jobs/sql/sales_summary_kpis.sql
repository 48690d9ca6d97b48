WITH s AS (
SELECT p.id, p.name, p.category, CAST(SUM(l.quantity_sold) AS BIGINT) AS total_sold
FROM ledger l JOIN products p ON p.uuid = l.product_uuid
WHERE l.quantity_sold > 0
GROUP BY p.id, p.name, p.category
)
SELECT CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COALESCE(SUM(total_sold), 0) AS BIGINT) AS total_sold,
       CASE WHEN COUNT(*) = 0 THEN NULL ELSE CAST(SUM(total_sold) AS DOUBLE) / COUNT(*) END AS mean_sold
FROM s
