SELECT DISTINCT * FROM daily_bars
