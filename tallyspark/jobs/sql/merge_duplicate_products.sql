WITH r AS (SELECT *, regexp_replace(id, '(\([1-9][0-9]*\))+$', '') AS root FROM products)
SELECT uuid, first_value(uuid) OVER (PARTITION BY root, name, category ORDER BY id, uuid) AS kept_uuid,
       CAST(COALESCE(SUM(stock) OVER (PARTITION BY root, name, category), 0) AS BIGINT) AS stock
FROM r
