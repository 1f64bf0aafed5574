WITH {latest_quotes}, {asof_bars},
n AS (SELECT * FROM adjusted WHERE day BETWEEN DATE '2024-12-23' AND DATE '2024-12-31'),
s AS (SELECT DISTINCT * FROM daily_bars),
j AS (
  SELECT s.*, n.day AS n_day, n.code AS n_code, n.open AS n_open, n.close AS n_close,
         n.volume AS n_volume, n.amount AS n_amount, n.high AS n_high, n.low AS n_low,
         n.rate AS n_rate, n.load_date AS n_load_date,
         CASE WHEN n.code IS NULL THEN 'kept' WHEN s.code IS NULL THEN 'inserted'
              WHEN s.open = n.open AND s.close = n.close AND s.high = n.high AND s.low = n.low
                   AND s.volume = n.volume AND s.amount = n.amount AND s.rate = n.rate THEN 'unchanged'
              ELSE 'updated' END AS action
  FROM s FULL JOIN n ON s.code = n.code AND s.day = n.day
)
SELECT coalesce(day, n_day) AS day, coalesce(code, n_code) AS code,
       CASE WHEN action IN ('inserted', 'updated') THEN n_open ELSE open END AS open,
       CASE WHEN action IN ('inserted', 'updated') THEN n_close ELSE close END AS close,
       CASE WHEN action IN ('inserted', 'updated') THEN n_volume ELSE volume END AS volume,
       CASE WHEN action IN ('inserted', 'updated') THEN n_amount ELSE amount END AS amount,
       CASE WHEN action IN ('inserted', 'updated') THEN n_high ELSE high END AS high,
       CASE WHEN action IN ('inserted', 'updated') THEN n_low ELSE low END AS low,
       CASE WHEN action IN ('inserted', 'updated') THEN n_rate ELSE rate END AS rate,
       CASE WHEN action IN ('inserted', 'updated') THEN n_load_date ELSE load_date END AS load_date,
       action
FROM j
