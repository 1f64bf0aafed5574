WITH b AS (SELECT DISTINCT code, day, close FROM daily_bars),
s AS (
  SELECT code, day, close, lag(day) OVER w AS prev_day, lag(close) OVER w AS prev_close
  FROM b WINDOW w AS (PARTITION BY code ORDER BY day)
),
td AS (SELECT DISTINCT day FROM trading_days)
SELECT code, day, prev_day, prev_close, close,
       CAST(close AS DOUBLE) / CAST(prev_close AS DOUBLE) - 1 AS change,
       CAST((SELECT count(*) FROM td WHERE td.day > s.prev_day AND td.day < s.day) AS INT) AS gap_days
FROM s WHERE prev_day IS NOT NULL AND abs(close - prev_close) > 0.11 * prev_close
