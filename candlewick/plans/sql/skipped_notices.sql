WITH sk AS (
  SELECT code, ex_date, exchange, min(feed_date) AS first_feed_date
  FROM dividend_notices WHERE exchange IS NULL OR exchange NOT IN ('SH', 'SZ')
  GROUP BY code, ex_date, exchange
),
h AS (
  SELECT substr(symbol, 3) AS code, CAST(date AS DATE) AS day FROM factor_history
  WHERE substr(symbol, 1, 2) IN ('sh', 'sz')
)
SELECT code, ex_date, exchange, first_feed_date,
       code IN (SELECT code FROM h) AS has_history,
       EXISTS (SELECT 1 FROM h WHERE h.code = sk.code AND h.day = sk.ex_date) AS factor_on_ex_date
FROM sk
