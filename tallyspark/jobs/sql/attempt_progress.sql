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
pos AS (SELECT question_id, row_number() OVER (ORDER BY question_id) - 1 AS position,
               COUNT(*) OVER () AS total FROM bank),
lastq AS (
  SELECT attempt_id, question_id FROM (
    SELECT attempt_id, question_id, row_number() OVER (PARTITION BY attempt_id ORDER BY seq DESC) AS rn
    FROM acc WHERE question_id IN (SELECT question_id FROM bank)) WHERE rn = 1
),
cnt AS (SELECT attempt_id, COUNT(*) AS attempted, COUNT(choice) AS selected FROM lat GROUP BY attempt_id),
fc AS (SELECT attempt_id, COUNT(*) AS flagged FROM flg GROUP BY attempt_id)
SELECT a.attempt_id,
       CAST(COALESCE(c.attempted, 0) AS BIGINT) AS attempted,
       CAST(COALESCE(c.selected, 0) AS BIGINT) AS selected,
       CAST(COALESCE(c.attempted, 0) - COALESCE(c.selected, 0) AS BIGINT) AS skipped,
       CAST(COALESCE(f.flagged, 0) AS BIGINT) AS flagged,
       CAST(pos.position + 1 AS DOUBLE) / pos.total AS progress
FROM attempts a
LEFT JOIN cnt c ON c.attempt_id = a.attempt_id
LEFT JOIN fc f ON f.attempt_id = a.attempt_id
LEFT JOIN lastq lq ON lq.attempt_id = a.attempt_id
LEFT JOIN pos ON pos.question_id = lq.question_id
