WITH m AS (SELECT DISTINCT product_uuid, seq, date, added, sold, remarks FROM movements)
SELECT m.product_uuid, m.seq, CASE WHEN p.uuid IS NULL THEN 'not_found' ELSE 'appended' END AS status,
       p.id AS product_id, p.name AS product_name, m.date, m.added AS quantity_added,
       m.sold AS quantity_sold, m.remarks
FROM m LEFT JOIN products p ON p.uuid = m.product_uuid
