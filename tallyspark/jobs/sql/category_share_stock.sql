WITH t AS (
SELECT category, CAST(COALESCE(SUM(stock), 0) AS BIGINT) AS stock
FROM products WHERE category IS NOT NULL GROUP BY category
)
SELECT category, stock,
       CASE WHEN SUM(stock) OVER () = 0 THEN NULL
            ELSE CAST(stock AS DOUBLE) / SUM(stock) OVER () END AS share
FROM t
