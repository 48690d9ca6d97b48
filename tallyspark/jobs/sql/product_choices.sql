SELECT uuid, id || ' - ' || name AS label
FROM products WHERE category = 'Hardware'
