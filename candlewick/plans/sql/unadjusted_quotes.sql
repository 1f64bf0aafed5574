WITH {latest_quotes}
SELECT code, day, exchange FROM staged WHERE code NOT IN (SELECT code FROM stock_factors)
