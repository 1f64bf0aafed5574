WITH {latest_quotes},
td AS (SELECT DISTINCT day FROM trading_days)
SELECT 'zh' || trade_date || '.csv' AS file_name,
       row_number() OVER (PARTITION BY trade_date ORDER BY ts_code) - 1 AS row_index,
       ts_code, trade_date, open, high, low, close, pre_close, change, rate, volume, amount
FROM latest
WHERE trade_date BETWEEN '20241223' AND '20251231'
  AND CAST(try_strptime(trade_date, '%Y%m%d') AS DATE) IN (SELECT day FROM td)
