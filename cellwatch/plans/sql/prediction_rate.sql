-- Distinct predictions per [end - 5 min, end) window with whole-minute ends, and per second.
WITH p AS (SELECT score_id, min(scored_at) AS t FROM scores GROUP BY score_id),
e AS (SELECT score_id, date_trunc('minute', t) + to_minutes(k) AS window_end
      FROM p, range(1, 6) r(k))
SELECT window_end, count(*) AS predictions, count(*) / 300.0 AS rate FROM e GROUP BY window_end
