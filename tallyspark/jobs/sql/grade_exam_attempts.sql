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
ans AS (
  SELECT attempt_id, question_id, choice FROM (
    SELECT attempt_id, question_id, choice,
           row_number() OVER (PARTITION BY attempt_id, question_id ORDER BY seq DESC) AS rn
    FROM acc WHERE kind = 'answer' AND question_id IN (SELECT question_id FROM bank)) WHERE rn = 1
),
sc AS (
  SELECT l.attempt_id, COUNT(*) FILTER (WHERE COALESCE(upper(trim(l.choice, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = upper(trim(b.answer, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), false)) AS score
  FROM ans l JOIN bank b ON b.question_id = l.question_id GROUP BY l.attempt_id
),
sub AS (SELECT attempt_id, arg_min(elapsed_ms, seq) AS e FROM acc WHERE kind = 'submit' GROUP BY attempt_id),
n AS (SELECT COUNT(*) AS total FROM bank)
SELECT a.attempt_id, CAST(COALESCE(sc.score, 0) AS BIGINT) AS score,
       CAST(n.total - COALESCE(sc.score, 0) AS BIGINT) AS wrong, CAST(n.total AS BIGINT) AS total,
       100 * CAST(COALESCE(sc.score, 0) AS DOUBLE) / n.total AS percentage,
       CASE WHEN 100 * CAST(COALESCE(sc.score, 0) AS DOUBLE) / n.total >= 90 THEN 'outstanding' WHEN 100 * CAST(COALESCE(sc.score, 0) AS DOUBLE) / n.total >= 75 THEN 'great' WHEN 100 * CAST(COALESCE(sc.score, 0) AS DOUBLE) / n.total >= 60 THEN 'good' ELSE 'study' END AS band,
       s.e IS NOT NULL AS submitted, CAST(CASE WHEN s.e IS NULL THEN a.limit_s ELSE a.limit_s - greatest(0, floor(a.limit_s - s.e / 1000.0)) END AS BIGINT) AS time_taken_s
FROM attempts a CROSS JOIN n
LEFT JOIN sc ON sc.attempt_id = a.attempt_id
LEFT JOIN sub s ON s.attempt_id = a.attempt_id
