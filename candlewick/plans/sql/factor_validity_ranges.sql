WITH h AS (
  SELECT DISTINCT symbol, CAST(date AS DATE) AS valid_from, CAST(hfq_factor AS DECIMAL(18,8)) AS factor
  FROM factor_history
)
SELECT symbol, substr(symbol, 3) AS code, upper(substr(symbol, 1, 2)) AS exchange, valid_from,
       lead(valid_from) OVER (PARTITION BY symbol ORDER BY valid_from) AS valid_to, factor
FROM h
