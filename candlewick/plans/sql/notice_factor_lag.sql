WITH el AS (
  SELECT code, exchange, ex_date, min(feed_date) AS first_feed_date
  FROM dividend_notices
  WHERE feed_date BETWEEN DATE '2025-01-02' AND DATE '2025-12-31'
    AND exchange IN ('SH', 'SZ') AND ex_date IS NOT NULL
  GROUP BY code, exchange, ex_date
),
h AS (SELECT DISTINCT symbol, CAST(date AS DATE) AS day FROM factor_history),
td AS (SELECT DISTINCT day FROM trading_days),
f AS (
  SELECT el.*, (SELECT min(h.day) FROM h
                WHERE h.symbol = lower(el.exchange) || el.code AND h.day >= el.ex_date) AS factor_day
  FROM el
)
SELECT code, exchange, ex_date, first_feed_date, factor_day,
       CASE WHEN factor_day IS NOT NULL
            THEN CAST((SELECT count(*) FROM td WHERE td.day > f.ex_date AND td.day <= f.factor_day) AS INT)
       END AS lag_days
FROM f
