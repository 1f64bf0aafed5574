WITH {latest_quotes}, {asof_bars},
s AS (SELECT DISTINCT * FROM daily_bars)
SELECT * FROM adjusted
UNION ALL
SELECT * FROM s WHERE day NOT IN (SELECT day FROM adjusted)
