WITH {latest_quotes},
n AS (
  SELECT DISTINCT code, ex_date, exchange, plan,
         TRY_CAST(regexp_extract(plan, '派([0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) AS cash,
         TRY_CAST(regexp_extract(plan, '送([0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) AS bonus,
         TRY_CAST(regexp_extract(plan, '转增([0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) AS transferred
  FROM dividend_notices
),
h AS (
  SELECT symbol, day, factor / lag(factor) OVER (PARTITION BY symbol ORDER BY day) AS step
  FROM (SELECT DISTINCT symbol, CAST(date AS DATE) AS day, CAST(hfq_factor AS DOUBLE) AS factor FROM factor_history)
),
r AS (
  SELECT n.*, h.step,
         CASE WHEN coalesce(cash, bonus, transferred) IS NOT NULL AND s.close - coalesce(cash, 0) / 10 > 0
              THEN s.close * (1 + (coalesce(bonus, 0) + coalesce(transferred, 0)) / 10)
                   / (s.close - coalesce(cash, 0) / 10) END AS implied
  FROM n
  ASOF LEFT JOIN staged s ON n.code = s.code AND upper(n.exchange) = upper(s.exchange) AND n.ex_date > s.day
  LEFT JOIN h ON h.symbol = lower(n.exchange) || n.code AND h.day = n.ex_date
)
SELECT code, ex_date, exchange, plan, implied, step, abs(implied - step) <= 0.005 FROM r
