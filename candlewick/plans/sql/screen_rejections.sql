WITH {screen_base}, {pattern},
cands AS (SELECT code FROM passing ORDER BY code LIMIT 300)
SELECT c.code,
       CASE WHEN w.code IS NULL THEN 'no_trigger'
            WHEN w.later_high <= w.peak THEN 'no_second_high'
            WHEN w.later_high >= 1.2 * w.peak THEN 'over_ceiling'
            ELSE 'selected' END AS stage,
       w.peak, w.later_high
FROM cands c LEFT JOIN waves w USING (code)
