WITH {screen_base}, {pattern},
cands AS (SELECT code FROM passing ORDER BY code LIMIT 300)
SELECT code, peak, later_high FROM waves
WHERE code IN (SELECT code FROM cands) AND later_high > peak AND later_high < 1.2 * peak
