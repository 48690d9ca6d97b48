SELECT p.uuid, p.stock, CAST(COALESCE(n.net, 0) AS BIGINT) AS ledger_net,
       CAST(p.stock - COALESCE(n.net, 0) AS BIGINT) AS gap
FROM products p
LEFT JOIN (SELECT product_uuid,
                  COALESCE(SUM(quantity_added), 0) - COALESCE(SUM(quantity_sold), 0) AS net
           FROM ledger GROUP BY product_uuid) n
  ON n.product_uuid = p.uuid
