WITH RECURSIVE m AS (SELECT DISTINCT product_uuid, seq, added, sold FROM movements),
k AS (
  SELECT m.product_uuid, m.seq, m.added, m.sold, COALESCE(p.stock, 0) AS opening,
         row_number() OVER (PARTITION BY m.product_uuid ORDER BY m.seq) AS rn,
         (m.added >= 1 AND m.sold = 0) OR (m.sold >= 1 AND m.added = 0) AS valid
  FROM m JOIN products p ON p.uuid = m.product_uuid
),
f(product_uuid, rn, seq, sold, status, stock_before, stock_after) AS (
  SELECT product_uuid, rn, seq, sold,
         CASE WHEN NOT valid THEN 'invalid_quantity' WHEN sold > opening THEN 'insufficient_stock' ELSE 'ok' END,
         opening,
         CASE WHEN valid AND sold <= opening THEN opening + added - sold ELSE opening END
  FROM k WHERE rn = 1
  UNION ALL
  SELECT k.product_uuid, k.rn, k.seq, k.sold,
         CASE WHEN NOT k.valid THEN 'invalid_quantity' WHEN k.sold > f.stock_after THEN 'insufficient_stock' ELSE 'ok' END,
         f.stock_after,
         CASE WHEN k.valid AND k.sold <= f.stock_after THEN f.stock_after + k.added - k.sold ELSE f.stock_after END
  FROM f JOIN k ON k.product_uuid = f.product_uuid AND k.rn = f.rn + 1
)
SELECT product_uuid, seq, status, CAST(stock_after AS BIGINT) AS stock_after FROM f
UNION ALL
SELECT DISTINCT product_uuid, seq, 'not_found' AS status, CAST(NULL AS BIGINT) AS stock_after
FROM movements WHERE product_uuid NOT IN (SELECT uuid FROM products)
