WITH {latest_quotes}, {asof_bars},
bars AS (
  SELECT code, day, close, amount FROM adjusted
  UNION ALL
  SELECT DISTINCT code, day, close, amount FROM daily_bars WHERE day NOT IN (SELECT day FROM adjusted)
)
SELECT code, day, CAST(sum(close) OVER w AS DECIMAL(28,4)) AS close_total,
       CAST(sum(amount) OVER w AS DECIMAL(32,2)) AS amount_total, count(*) OVER w AS bars
FROM bars WINDOW w AS (PARTITION BY code ORDER BY day)
