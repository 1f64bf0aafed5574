WITH {screen_base}, {pattern},
grid AS (
  SELECT pr, ar, ce FROM (VALUES (1.05), (1.1), (1.2)) p(pr), (VALUES (1.5), (2.0), (3.0)) a(ar),
                         (VALUES (1.1), (1.2), (1.3)) c(ce)
),
per_code AS (
  SELECT s.*, w.peak, w.later_high FROM sums s JOIN waves w USING (code)
  WHERE s.code IN (SELECT code FROM daily_bars WHERE day = DATE '2024-01-02')
)
SELECT CAST(g.pr AS DECIMAL(4,2)) AS price_ratio, CAST(g.ar AS DECIMAL(4,2)) AS amount_ratio,
       CAST(g.ce AS DECIMAL(4,2)) AS ceiling,
       count(p.code) FILTER (WHERE p.rn > 0 AND p.rcs * p.bn > g.pr * p.bcs * p.rn
                                AND p.ras * p.bn > g.ar * p.bas * p.rn
                                AND p.later_high > p.peak AND p.later_high < g.ce * p.peak) AS selected
FROM grid g LEFT JOIN per_code p ON true
GROUP BY g.pr, g.ar, g.ce
