SELECT uuid, id, name, category, stock FROM products
WHERE category IN ('Hardware', 'Kitchen') OR category IS NULL
