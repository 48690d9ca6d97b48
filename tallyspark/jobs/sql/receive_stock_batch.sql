WITH r AS (SELECT DISTINCT product_uuid, seq, added FROM movements WHERE added >= 1 AND sold = 0)
SELECT p.uuid, CAST(COUNT(*) AS BIGINT) AS receipts, CAST(SUM(r.added) AS BIGINT) AS units_added,
       CAST(COALESCE(p.stock, 0) + SUM(r.added) AS BIGINT) AS stock
FROM r JOIN products p ON p.uuid = r.product_uuid
GROUP BY p.uuid, p.stock
