WITH {latest_quotes},
per_version AS (
  SELECT * FROM v
  QUALIFY row_number() OVER (PARTITION BY ts_code, trade_date, landed_at
    ORDER BY ok DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
             close DESC NULLS LAST, pre_close DESC NULLS LAST, change DESC NULLS LAST,
             rate DESC NULLS LAST, volume DESC NULLS LAST, amount DESC NULLS LAST) = 1
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ts_code, trade_date ORDER BY landed_at DESC) AS k FROM per_version
),
pairs AS (
  SELECT a.ts_code, a.trade_date, b.landed_at AS previous_landed_at, a.landed_at AS latest_landed_at,
    concat_ws(',',
      CASE WHEN a.open IS DISTINCT FROM b.open THEN 'open' END,
      CASE WHEN a.high IS DISTINCT FROM b.high THEN 'high' END,
      CASE WHEN a.low IS DISTINCT FROM b.low THEN 'low' END,
      CASE WHEN a.close IS DISTINCT FROM b.close THEN 'close' END,
      CASE WHEN a.rate IS DISTINCT FROM b.rate THEN 'rate' END,
      CASE WHEN a.volume IS DISTINCT FROM b.volume THEN 'volume' END,
      CASE WHEN a.amount IS DISTINCT FROM b.amount THEN 'amount' END) AS changed
  FROM ranked a JOIN ranked b ON a.ts_code = b.ts_code AND a.trade_date = b.trade_date AND a.k = 1 AND b.k = 2
)
SELECT * FROM pairs WHERE changed <> ''
