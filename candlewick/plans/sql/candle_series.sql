WITH {screen_base}, {pattern},
cands AS (SELECT code FROM passing ORDER BY code LIMIT 300),
sel AS (SELECT code FROM waves WHERE code IN (SELECT code FROM cands) AND later_high > peak AND later_high < 1.2 * peak)
SELECT b.code, CAST(b.day AS TIMESTAMP) AS ts, b.code || ':' || m.name AS label,
       b.open, b.close, b.high, b.low, b.volume
FROM bars b JOIN security_master m ON m.code = b.code, cut
WHERE b.code IN (SELECT code FROM sel) AND b.day > cut.bc AND b.day <= DATE '2024-12-31'
