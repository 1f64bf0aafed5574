WITH {latest_quotes},
st AS (SELECT * FROM staged WHERE day BETWEEN DATE '2024-12-23' AND DATE '2025-12-31'),
elig AS (
  SELECT DISTINCT code, lower(exchange) || code AS symbol, feed_date FROM dividend_notices
  WHERE exchange IN ('SH', 'SZ') AND feed_date BETWEEN DATE '2024-12-23' AND DATE '2025-12-31'
),
hist AS (SELECT DISTINCT symbol, date, CAST(hfq_factor AS DECIMAL(18,8)) AS factor FROM factor_history),
ev AS (
  SELECT e.code, e.feed_date, CAST(h.date AS DATE) AS factor_day, h.factor
  FROM elig e JOIN hist h ON h.symbol = e.symbol AND CAST(h.date AS DATE) <= e.feed_date
  QUALIFY row_number() OVER (PARTITION BY e.code, e.feed_date, e.symbol ORDER BY h.date DESC) = 1
),
pick AS (
  SELECT st.*, ev.factor AS notice_factor FROM st LEFT JOIN ev ON ev.code = st.code AND ev.feed_date <= st.day
  QUALIFY row_number() OVER (PARTITION BY st.code, st.day
                             ORDER BY ev.feed_date DESC NULLS LAST, ev.factor_day DESC NULLS LAST, ev.factor DESC NULLS LAST) = 1
),
priced AS (
  SELECT p.*, coalesce(p.notice_factor, sf.factor) AS factor
  FROM pick p LEFT JOIN (SELECT DISTINCT code, factor FROM stock_factors) sf USING (code)
)
SELECT day, code, CAST(round(open * factor, 4) AS DECIMAL(18,4)) AS open,
       CAST(round(close * factor, 4) AS DECIMAL(18,4)) AS close, volume, amount,
       CAST(round(high * factor, 4) AS DECIMAL(18,4)) AS high,
       CAST(round(low * factor, 4) AS DECIMAL(18,4)) AS low, rate, load_date
FROM priced WHERE factor IS NOT NULL
