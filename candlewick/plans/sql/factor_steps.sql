WITH h AS (
  SELECT DISTINCT symbol, CAST(date AS DATE) AS day, CAST(hfq_factor AS DECIMAL(18,8)) AS factor
  FROM factor_history
),
s AS (
  SELECT symbol, day, factor, lag(factor) OVER (PARTITION BY symbol ORDER BY day) AS prev_factor
  FROM h
),
ex AS (SELECT DISTINCT code, ex_date FROM dividend_notices WHERE ex_date IS NOT NULL)
SELECT s.symbol, substr(s.symbol, 3) AS code, s.day AS step_date, s.prev_factor, s.factor,
       CAST(s.factor AS DOUBLE) / CAST(s.prev_factor AS DOUBLE) AS step_ratio,
       EXISTS (SELECT 1 FROM ex WHERE ex.code = substr(s.symbol, 3) AND ex.ex_date = s.day) AS noticed
FROM s
WHERE s.prev_factor IS NOT NULL AND s.factor <> s.prev_factor
