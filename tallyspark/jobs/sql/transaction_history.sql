SELECT l.uuid, l.date, l.product_id, l.product_name, l.quantity_added,
       l.quantity_sold, l.remarks, p.category
FROM ledger l LEFT JOIN products p ON p.name = l.product_name
