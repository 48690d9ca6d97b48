WITH ev AS (SELECT DISTINCT attempt_id, seq, elapsed_ms, kind, question_id, choice FROM exam_events),
fs AS (SELECT attempt_id, MIN(seq) AS first_submit FROM ev WHERE kind = 'submit' GROUP BY attempt_id),
r AS (
  SELECT ev.attempt_id, ev.seq, ev.kind,
         CASE WHEN a.attempt_id IS NULL THEN 'unknown_attempt'
              WHEN ev.seq > fs.first_submit THEN 'after_submit'
              WHEN ev.elapsed_ms > (a.limit_s - 1) * 1000 THEN 'past_deadline' END AS reason
  FROM ev LEFT JOIN attempts a ON a.attempt_id = ev.attempt_id
  LEFT JOIN fs ON fs.attempt_id = ev.attempt_id
)
SELECT attempt_id, seq, kind, reason FROM r WHERE reason IS NOT NULL
