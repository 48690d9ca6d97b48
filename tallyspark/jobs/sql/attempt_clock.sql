WITH c AS (
  SELECT attempt_id,
         CAST(greatest(0, floor(limit_s - (epoch_us(TIMESTAMPTZ '2026-03-01 12:00:00+00') - epoch_us(started_at)) / 1e6)) AS BIGINT) AS sl
  FROM attempts WHERE started_at <= TIMESTAMPTZ '2026-03-01 12:00:00+00'
)
SELECT attempt_id, sl AS seconds_left, printf('%02d:%02d', sl // 60, sl % 60) AS mmss, sl = 0 AS expired,
       CASE WHEN sl <= 60 THEN 'critical' WHEN sl <= 300 THEN 'warning' ELSE 'normal' END AS urgency
FROM c
