WITH h AS (
SELECT l.uuid, l.date, l.product_id, l.product_name, l.quantity_added,
       l.quantity_sold, l.remarks, p.category
FROM ledger l LEFT JOIN products p ON p.name = l.product_name
)
SELECT CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COALESCE(SUM(quantity_added), 0) AS BIGINT) AS total_added,
       CAST(COALESCE(SUM(quantity_sold), 0) AS BIGINT) AS total_sold
FROM h
WHERE category IN ('Hardware', 'Tools') AND date = DATE '2025-06-30'
