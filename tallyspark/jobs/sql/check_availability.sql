WITH s AS (SELECT DISTINCT product_uuid, seq, added, sold FROM movements WHERE sold >= 1 AND added = 0)
SELECT s.product_uuid, s.seq,
       CASE WHEN p.uuid IS NULL THEN 'not_found' WHEN p.stock - s.sold < 0 THEN 'insufficient_stock' ELSE 'ok' END AS status,
       CASE WHEN p.uuid IS NOT NULL AND NOT (p.stock - s.sold < 0) THEN CAST(p.stock - s.sold AS BIGINT) END AS remaining
FROM s LEFT JOIN products p ON p.uuid = s.product_uuid
