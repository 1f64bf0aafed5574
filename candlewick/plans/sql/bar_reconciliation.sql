WITH {latest_quotes}, {asof_bars},
s AS (SELECT DISTINCT * FROM daily_bars),
j AS (
  SELECT s.code, s.day, s.close AS stored_close, a.close AS recomputed_close,
    concat_ws(',',
      CASE WHEN s.open IS DISTINCT FROM a.open THEN 'open' END,
      CASE WHEN s.high IS DISTINCT FROM a.high THEN 'high' END,
      CASE WHEN s.low IS DISTINCT FROM a.low THEN 'low' END,
      CASE WHEN s.close IS DISTINCT FROM a.close THEN 'close' END,
      CASE WHEN s.volume IS DISTINCT FROM a.volume THEN 'volume' END,
      CASE WHEN s.amount IS DISTINCT FROM a.amount THEN 'amount' END) AS changed
  FROM s JOIN adjusted a ON a.code = s.code AND a.day = s.day
)
SELECT * FROM j WHERE changed <> ''
