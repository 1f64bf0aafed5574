WITH {latest_quotes},
st AS (SELECT * FROM staged WHERE day = DATE '2025-06-16'),
elig AS (
  SELECT DISTINCT lower(exchange) || code AS symbol FROM dividend_notices
  WHERE feed_date = DATE '2025-06-16' AND exchange IN ('SH', 'SZ')
),
fresh AS (
  SELECT substr(h.symbol, 3) AS code, CAST(h.hfq_factor AS DECIMAL(18,8)) AS factor
  FROM factor_history h JOIN elig USING (symbol)
  WHERE CAST(h.date AS DATE) <= DATE '2025-06-16'
  QUALIFY row_number() OVER (PARTITION BY h.symbol ORDER BY h.date DESC) = 1
),
f AS (
  SELECT code, factor FROM fresh
  UNION ALL SELECT DISTINCT code, factor FROM stock_factors WHERE code NOT IN (SELECT code FROM fresh)
)
SELECT st.day, st.code, CAST(round(st.open * f.factor, 4) AS DECIMAL(18,4)) AS open,
       CAST(round(st.close * f.factor, 4) AS DECIMAL(18,4)) AS close, st.volume, st.amount,
       CAST(round(st.high * f.factor, 4) AS DECIMAL(18,4)) AS high,
       CAST(round(st.low * f.factor, 4) AS DECIMAL(18,4)) AS low, st.rate, st.load_date
FROM st JOIN f USING (code)
