SELECT substr(symbol, 3) AS code, CAST(date AS DATE) AS day, CAST(hfq_factor AS DECIMAL(18,8)) AS factor
FROM factor_history WHERE CAST(date AS DATE) <= DATE '2024-12-31'
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC) = 1
