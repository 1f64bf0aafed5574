WITH s AS (
  SELECT DISTINCT lower(exchange) || code AS symbol FROM dividend_notices
  WHERE feed_date BETWEEN DATE '2025-01-02' AND DATE '2025-12-31' AND exchange IN ('SH', 'SZ')
),
fresh AS (
  SELECT substr(h.symbol, 3) AS code, CAST(h.date AS DATE) AS day, CAST(h.hfq_factor AS DECIMAL(18,8)) AS factor
  FROM factor_history h JOIN s USING (symbol)
  WHERE CAST(h.date AS DATE) <= DATE '2025-12-31'
  QUALIFY row_number() OVER (PARTITION BY h.symbol ORDER BY h.date DESC) = 1
)
SELECT day, code, factor FROM fresh
UNION ALL
SELECT DISTINCT day, code, factor FROM stock_factors WHERE code NOT IN (SELECT code FROM fresh)
