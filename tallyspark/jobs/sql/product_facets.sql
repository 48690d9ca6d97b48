SELECT DISTINCT name FROM products
WHERE category IN ('Hardware', 'Tools') OR category IS NULL
