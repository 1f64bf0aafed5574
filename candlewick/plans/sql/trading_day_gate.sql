SELECT CAST(d AS DATE) AS day, CAST(d AS DATE) IN (SELECT day FROM trading_days) AS is_trading_day,
       strftime(d, '%Y%m%d') AS trade_date_text
FROM range(DATE '2024-12-23', DATE '2026-01-01', INTERVAL 1 DAY) t(d)
