SELECT date, CAST(COALESCE(SUM(quantity_sold), 0) AS BIGINT) AS sold
FROM ledger
WHERE date IS NOT NULL
  AND CAST(date AS TIMESTAMP) >= TIMESTAMP '2025-12-15 12:00:00' - INTERVAL 30 DAY
GROUP BY date
