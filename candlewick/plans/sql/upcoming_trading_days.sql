SELECT DISTINCT trade_date AS day FROM calendar_feed WHERE trade_date > DATE '2025-12-12'
