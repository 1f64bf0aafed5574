SELECT DISTINCT code, exchange, lower(exchange) || code AS symbol, feed_date
FROM dividend_notices
WHERE feed_date BETWEEN DATE '2025-01-02' AND DATE '2025-12-31' AND exchange IN ('SH', 'SZ')
