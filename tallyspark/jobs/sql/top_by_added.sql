WITH s AS (
SELECT p.id, p.name, p.category, p.stock AS current_stock,
       CAST(SUM(l.quantity_added) AS BIGINT) AS total_added
FROM ledger l JOIN products p ON p.uuid = l.product_uuid
WHERE l.quantity_added > 0
GROUP BY p.id, p.name, p.category, p.stock
)
SELECT CAST(row_number() OVER (ORDER BY total_added DESC, id, name, category ASC NULLS FIRST,
                                  current_stock ASC NULLS FIRST) AS INTEGER) AS rank,
       id, name, category, total_added, current_stock
FROM s
QUALIFY rank <= 10
