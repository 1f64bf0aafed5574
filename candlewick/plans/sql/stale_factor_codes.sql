WITH h AS (
  SELECT substr(symbol, 3) AS code, CAST(date AS DATE) AS history_day,
         CAST(hfq_factor AS DECIMAL(18,8)) AS history_factor
  FROM factor_history
  WHERE substr(symbol, 1, 2) IN ('sh', 'sz') AND CAST(date AS DATE) <= DATE '2024-12-31'
  QUALIFY row_number() OVER (PARTITION BY substr(symbol, 3) ORDER BY date DESC) = 1
),
s AS (SELECT DISTINCT code, day, factor FROM stock_factors)
SELECT s.code, s.day AS stored_day, s.factor AS stored_factor, h.history_day, h.history_factor
FROM s LEFT JOIN h USING (code)
WHERE h.history_factor IS NULL OR s.factor <> h.history_factor
