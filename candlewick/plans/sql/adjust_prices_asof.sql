WITH {latest_quotes},
h AS (SELECT DISTINCT symbol, date, CAST(hfq_factor AS DECIMAL(18,8)) AS factor FROM factor_history),
q AS (SELECT *, lower(exchange) || code AS symbol FROM staged),
pick AS (
  SELECT q.*, h.factor FROM q JOIN h ON h.symbol = q.symbol AND CAST(h.date AS DATE) <= q.day
  QUALIFY row_number() OVER (PARTITION BY q.code, q.day, q.symbol ORDER BY h.date DESC) = 1
)
SELECT day, code, CAST(round(open * factor, 4) AS DECIMAL(18,4)) AS open,
       CAST(round(close * factor, 4) AS DECIMAL(18,4)) AS close, volume, amount,
       CAST(round(high * factor, 4) AS DECIMAL(18,4)) AS high,
       CAST(round(low * factor, 4) AS DECIMAL(18,4)) AS low, rate, load_date
FROM pick
