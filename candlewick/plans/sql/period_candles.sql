WITH b AS (SELECT DISTINCT day, code, open, close, high, low, volume, amount FROM daily_bars),
p AS (
  SELECT 'week' AS period, CAST(date_trunc('week', day) AS DATE) AS period_start, * FROM b
  UNION ALL
  SELECT 'month', CAST(date_trunc('month', day) AS DATE), * FROM b
)
SELECT code, period, period_start, arg_min(open, day), arg_max(close, day), max(high), min(low),
       sum(volume), sum(amount), count(*)
FROM p GROUP BY code, period, period_start
