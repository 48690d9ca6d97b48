SELECT uuid, CAST(row_number() OVER (ORDER BY id, uuid) AS BIGINT) AS position,
       id, name, category, stock
FROM products
