SELECT DISTINCT day FROM trading_days
WHERE day BETWEEN (SELECT min(day) FROM daily_bars) AND (SELECT max(day) FROM daily_bars)
  AND day NOT IN (SELECT day FROM daily_bars)
