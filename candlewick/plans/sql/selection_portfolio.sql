WITH {backtest},
after AS (
  SELECT s.as_of, b.code, b.day FROM selected s JOIN bars b ON b.code = s.code AND b.day > s.as_of
  QUALIFY row_number() OVER (PARTITION BY s.as_of, b.code ORDER BY b.day) <= 5
),
flagged AS (
  SELECT *, (code, day) IN (SELECT (code, day) FROM after) AS held FROM bars
),
based AS (
  SELECT *, CASE WHEN lag(held) OVER w THEN lag(close) OVER w ELSE open END AS base
  FROM flagged WINDOW w AS (PARTITION BY code ORDER BY day)
),
per_day AS (
  SELECT day, count(*) AS held, avg(CAST(close AS DOUBLE) / CAST(base AS DOUBLE) - 1) AS day_return
  FROM based WHERE held AND base <> 0 GROUP BY day
),
valued AS (
  SELECT d.as_of AS day, coalesce(p.held, 0) AS held, coalesce(p.day_return, 0) AS day_return,
         product(1 + coalesce(p.day_return, 0)) OVER (ORDER BY d.as_of) AS value
  FROM dates d LEFT JOIN per_day p ON p.day = d.as_of
)
SELECT *, value / greatest(max(value) OVER (ORDER BY day), 1) - 1 AS drawdown FROM valued
