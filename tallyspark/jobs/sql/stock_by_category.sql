SELECT category, CAST(COALESCE(SUM(stock), 0) AS BIGINT) AS stock
FROM products WHERE category IS NOT NULL GROUP BY category
