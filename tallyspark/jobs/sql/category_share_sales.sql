WITH t AS (
WITH s AS (
SELECT p.id, p.name, p.category, CAST(SUM(l.quantity_sold) AS BIGINT) AS total_sold
FROM ledger l JOIN products p ON p.uuid = l.product_uuid
WHERE l.quantity_sold > 0
GROUP BY p.id, p.name, p.category
)
SELECT category, CAST(COALESCE(SUM(total_sold), 0) AS BIGINT) AS total_sold
FROM s WHERE category IS NOT NULL GROUP BY category
)
SELECT category, total_sold,
       CASE WHEN SUM(total_sold) OVER () = 0 THEN NULL
            ELSE CAST(total_sold AS DOUBLE) / SUM(total_sold) OVER () END AS share
FROM t
