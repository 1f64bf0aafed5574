SELECT DISTINCT code FROM stock_factors WHERE code NOT IN (SELECT code FROM security_master)
