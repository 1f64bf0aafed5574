WITH days AS (SELECT DISTINCT day FROM trading_days WHERE day < DATE '2024-12-31'),
ranked AS (SELECT day, row_number() OVER (ORDER BY day DESC) - 1 AS n FROM days)
SELECT CAST(n AS INT) AS n, day AS cutoff FROM ranked WHERE n IN (25, 100)
