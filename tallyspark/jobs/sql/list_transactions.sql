SELECT uuid,
       CAST(row_number() OVER (ORDER BY date DESC NULLS FIRST, uuid) AS BIGINT) AS position,
       date, product_id, product_name, quantity_added, quantity_sold, remarks
FROM ledger
