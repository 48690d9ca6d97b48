WITH bank AS (SELECT * FROM questions WHERE question IS NOT NULL AND answer IS NOT NULL),
papers AS (
  SELECT a.attempt_id,
         CAST(row_number() OVER (PARTITION BY a.attempt_id ORDER BY b.question_id) - 1 AS INTEGER) AS position,
         b.question_id
  FROM attempts a CROSS JOIN bank b
)
SELECT attempt_id, position, question_id FROM papers
