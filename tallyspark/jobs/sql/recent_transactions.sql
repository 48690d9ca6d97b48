SELECT uuid, date, product_uuid, quantity_added, quantity_sold
FROM ledger WHERE date >= DATE '2025-11-15'
