SELECT day FROM trading_days
UNION
SELECT trade_date FROM calendar_feed WHERE trade_date > DATE '2024-01-01'
