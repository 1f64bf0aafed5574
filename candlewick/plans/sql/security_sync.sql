SELECT code, name FROM security_master
UNION ALL
SELECT l.code, min(l.name) AS name FROM code_listings l
WHERE l.name IS NOT NULL AND l.code IN (SELECT code FROM stock_factors)
  AND l.code NOT IN (SELECT code FROM security_master)
GROUP BY l.code
