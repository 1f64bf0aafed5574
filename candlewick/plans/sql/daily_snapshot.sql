WITH {latest_quotes}
SELECT ts_code, trade_date, open, high, low, close, pre_close, change, rate, volume, amount, landed_at
FROM latest WHERE trade_date = '20250408'
