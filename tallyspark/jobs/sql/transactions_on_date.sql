SELECT uuid, date, product_id, product_name, quantity_added, quantity_sold, remarks
FROM ledger WHERE date = DATE '2025-06-30'
