SELECT m.product_uuid, p.uuid IS NOT NULL AS found, p.id, p.name, p.stock
FROM (SELECT DISTINCT product_uuid FROM movements) m
LEFT JOIN products p ON p.uuid = m.product_uuid
