SELECT CAST(COUNT(*) AS BIGINT) AS product_count,
       CAST(COALESCE(SUM(stock), 0) AS BIGINT) AS total_stock,
       CAST(COUNT(*) FILTER (WHERE stock < 10) AS BIGINT) AS low_stock_count
FROM products
