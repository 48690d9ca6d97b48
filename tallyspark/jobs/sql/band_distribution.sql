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
papers AS (
  SELECT a.attempt_id,
         CAST(row_number() OVER (PARTITION BY a.attempt_id ORDER BY b.question_id) - 1 AS INTEGER) AS position,
         b.question_id
  FROM attempts a CROSS JOIN bank b
),
graded AS (
  SELECT p.attempt_id, p.question_id, l.choice, b.answer, COALESCE(upper(trim(l.choice, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = upper(trim(b.answer, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), false) AS correct
  FROM papers p LEFT JOIN lat l ON l.attempt_id = p.attempt_id AND l.question_id = p.question_id
  JOIN bank b ON b.question_id = p.question_id
),
scores AS (
  SELECT attempt_id, score, total - score AS wrong, total, pct AS percentage, CASE WHEN pct >= 90 THEN 'outstanding' WHEN pct >= 75 THEN 'great' WHEN pct >= 60 THEN 'good' ELSE 'study' END AS band
  FROM (SELECT attempt_id, CAST(COUNT(*) FILTER (WHERE correct) AS BIGINT) AS score,
               CAST(COUNT(*) AS BIGINT) AS total,
               CAST(COUNT(*) FILTER (WHERE correct) AS DOUBLE) / COUNT(*) * 100 AS pct
        FROM graded GROUP BY attempt_id)
),
bands AS (SELECT * FROM (VALUES ('outstanding'), ('great'), ('good'), ('study')) t(band))
SELECT b.band, CAST(COUNT(s.attempt_id) AS BIGINT) AS attempts
FROM bands b LEFT JOIN scores s ON s.band = b.band GROUP BY b.band
