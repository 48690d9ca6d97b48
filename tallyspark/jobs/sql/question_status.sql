WITH bank AS (SELECT * FROM questions WHERE question IS NOT NULL AND answer IS NOT NULL),
ev AS (SELECT DISTINCT attempt_id, seq, elapsed_ms, kind, question_id, choice FROM exam_events),
fs AS (SELECT attempt_id, MIN(seq) AS first_submit FROM ev WHERE kind = 'submit' GROUP BY attempt_id),
acc AS (
  SELECT ev.attempt_id, ev.seq, ev.elapsed_ms, ev.kind, ev.question_id, ev.choice
  FROM ev JOIN attempts a ON a.attempt_id = ev.attempt_id
  LEFT JOIN fs ON fs.attempt_id = ev.attempt_id
  WHERE (fs.first_submit IS NULL OR ev.seq <= fs.first_submit)
    AND ev.elapsed_ms <= (a.limit_s - 1) * 1000
),
lat AS (
  SELECT t.attempt_id, t.question_id, a.choice
  FROM (SELECT DISTINCT attempt_id, question_id FROM acc
        WHERE kind IN ('view', 'answer') AND question_id IN (SELECT question_id FROM bank)) t
  LEFT JOIN (SELECT attempt_id, question_id, choice,
                    row_number() OVER (PARTITION BY attempt_id, question_id ORDER BY seq DESC) AS rn
             FROM acc WHERE kind = 'answer') a
    ON a.attempt_id = t.attempt_id AND a.question_id = t.question_id AND a.rn = 1
),
flg AS (
  SELECT attempt_id, question_id FROM acc
  WHERE kind = 'flag' AND question_id IN (SELECT question_id FROM bank)
  GROUP BY attempt_id, question_id HAVING COUNT(*) % 2 = 1
),
papers AS (
  SELECT a.attempt_id,
         CAST(row_number() OVER (PARTITION BY a.attempt_id ORDER BY b.question_id) - 1 AS INTEGER) AS position,
         b.question_id
  FROM attempts a CROSS JOIN bank b
)
SELECT p.attempt_id, p.question_id,
       CASE WHEN f.attempt_id IS NOT NULL THEN 'flagged'
            WHEN l.attempt_id IS NOT NULL THEN 'answered' ELSE 'not_answered' END AS status
FROM papers p
LEFT JOIN flg f ON f.attempt_id = p.attempt_id AND f.question_id = p.question_id
LEFT JOIN lat l ON l.attempt_id = p.attempt_id AND l.question_id = p.question_id
