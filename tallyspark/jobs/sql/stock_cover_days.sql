WITH s AS (
  SELECT product_uuid, SUM(quantity_sold) AS sold
  FROM ledger
  WHERE date >= DATE '2025-11-15' AND date <= DATE '2025-12-14' AND quantity_sold > 0
  GROUP BY product_uuid
)
SELECT p.uuid, p.id, p.name, p.stock, CAST(COALESCE(s.sold, 0) AS BIGINT) AS sold_recent,
       COALESCE(s.sold, 0) / 30.0 AS daily_rate,
       CASE WHEN COALESCE(s.sold, 0) > 0 THEN p.stock / (s.sold / 30.0) END AS cover_days
FROM products p LEFT JOIN s ON s.product_uuid = p.uuid
