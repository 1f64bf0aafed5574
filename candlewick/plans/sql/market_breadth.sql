WITH b AS (SELECT DISTINCT code, day, close, amount FROM daily_bars),
m AS (SELECT day, close, amount,
             lag(close) OVER (PARTITION BY code ORDER BY day) AS prev_close
      FROM b)
SELECT day,
       count(*) AS codes,
       count(*) FILTER (WHERE close > prev_close) AS advancing,
       count(*) FILTER (WHERE close < prev_close) AS declining,
       count(*) FILTER (WHERE close = prev_close) AS unchanged,
       count(*) FILTER (WHERE prev_close IS NULL) AS first_bars,
       sum(amount) AS total_amount
FROM m
GROUP BY day
