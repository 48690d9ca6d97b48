SELECT CAST(row_number() OVER (ORDER BY stock DESC NULLS LAST, id, uuid) AS INTEGER) AS rank,
       uuid, id, name, category, stock
FROM products
QUALIFY rank <= 10
