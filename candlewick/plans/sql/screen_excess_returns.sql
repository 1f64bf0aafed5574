WITH {backtest},
fr AS (
  SELECT code, day AS as_of,
         CASE WHEN close <> 0
              THEN CAST(lead(close, 5) OVER (PARTITION BY code ORDER BY day) AS DOUBLE)
                   / CAST(close AS DOUBLE) - 1 END AS forward_return
  FROM bars
),
sel AS (SELECT DISTINCT as_of, code FROM selected),
picked AS (
  SELECT s.as_of, count(*) AS selected, count(f.forward_return) AS selected_returns,
         avg(f.forward_return) AS selected_mean_return
  FROM sel s LEFT JOIN fr f ON f.code = s.code AND f.as_of = s.as_of
  GROUP BY s.as_of
),
market AS (
  SELECT as_of, count(forward_return) AS market_codes, avg(forward_return) AS market_mean_return
  FROM fr GROUP BY as_of
)
SELECT d.as_of, coalesce(p.selected, 0) AS selected, coalesce(p.selected_returns, 0) AS selected_returns,
       p.selected_mean_return, coalesce(m.market_codes, 0) AS market_codes, m.market_mean_return,
       p.selected_mean_return - m.market_mean_return AS excess_return
FROM dates d LEFT JOIN picked p ON p.as_of = d.as_of LEFT JOIN market m ON m.as_of = d.as_of
