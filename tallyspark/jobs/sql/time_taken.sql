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
sub AS (SELECT attempt_id, arg_min(elapsed_ms, seq) AS e FROM acc WHERE kind = 'submit' GROUP BY attempt_id)
SELECT a.attempt_id, CAST(CASE WHEN s.e IS NULL THEN a.limit_s ELSE a.limit_s - greatest(0, floor(a.limit_s - s.e / 1000.0)) END AS BIGINT) AS time_taken_s, printf('%02d:%02d', CAST(CASE WHEN s.e IS NULL THEN a.limit_s ELSE a.limit_s - greatest(0, floor(a.limit_s - s.e / 1000.0)) END AS BIGINT) // 60, CAST(CASE WHEN s.e IS NULL THEN a.limit_s ELSE a.limit_s - greatest(0, floor(a.limit_s - s.e / 1000.0)) END AS BIGINT) % 60) AS mmss
FROM attempts a LEFT JOIN sub s ON s.attempt_id = a.attempt_id
WHERE s.e IS NOT NULL
   OR (epoch_us(TIMESTAMPTZ '2026-08-01 00:00:00+00') - epoch_us(a.started_at)) / 1e6 > a.limit_s - 1
