SELECT date, CAST(COALESCE(SUM(quantity_sold), 0) AS BIGINT) AS sold,
       CAST(COALESCE(SUM(quantity_added), 0) AS BIGINT) AS added
FROM ledger WHERE date IS NOT NULL GROUP BY date
