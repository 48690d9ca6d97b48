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
qopts AS (
  SELECT question_id, 'A' AS label, trim(option1, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS text FROM bank WHERE trim(option1, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) <> ''
  UNION ALL
  SELECT question_id, 'B' AS label, trim(option2, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS text FROM bank WHERE trim(option2, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) <> ''
  UNION ALL
  SELECT question_id, 'C' AS label, trim(option3, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS text FROM bank WHERE trim(option3, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) <> ''
  UNION ALL
  SELECT question_id, 'D' AS label, trim(option4, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS text FROM bank WHERE trim(option4, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) <> ''
  UNION ALL
  SELECT question_id, 'E' AS label, trim(option5, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS text FROM bank WHERE trim(option5, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) <> ''
  UNION ALL
  SELECT question_id, 'F' AS label, trim(option6, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS text FROM bank WHERE trim(option6, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) <> ''
),
opts AS (SELECT question_id, list(struct_pack(label := label, text := text) ORDER BY label) AS options
         FROM qopts GROUP BY question_id)
SELECT g.attempt_id, g.question_id, CAST(p.position + 1 AS INTEGER) AS number,
       substring(b.question, 1, 60) || '...' AS preview, b.question,
       CASE WHEN l.attempt_id IS NULL THEN 'Not Answered' ELSE l.choice END AS shown,
       g.answer, g.correct, CASE WHEN NOT g.correct THEN o.options END AS options
FROM graded g
JOIN papers p ON p.attempt_id = g.attempt_id AND p.question_id = g.question_id
LEFT JOIN lat l ON l.attempt_id = g.attempt_id AND l.question_id = g.question_id
JOIN bank b ON b.question_id = g.question_id
LEFT JOIN opts o ON o.question_id = g.question_id
