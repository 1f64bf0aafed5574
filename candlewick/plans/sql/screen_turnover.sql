WITH {backtest},
s AS (SELECT DISTINCT sel.as_of, sel.code, d.t FROM selected sel JOIN dates d USING (as_of)),
runs AS (
  SELECT s.as_of, s.code,
         s.t - coalesce((SELECT max(d.t) FROM dates d
                         WHERE d.t < s.t AND NOT EXISTS (SELECT 1 FROM s x WHERE x.code = s.code AND x.t = d.t)),
                        (SELECT min(t) FROM dates) - 1) AS held
  FROM s
)
SELECT d.as_of,
  (SELECT count(*) FROM s WHERE s.t = d.t) AS selected,
  (SELECT count(*) FROM s WHERE s.t = d.t
     AND NOT EXISTS (SELECT 1 FROM s p WHERE p.code = s.code AND p.t = d.t - 1)) AS entered,
  (SELECT count(*) FROM s p WHERE p.t = d.t - 1
     AND NOT EXISTS (SELECT 1 FROM s c WHERE c.code = p.code AND c.t = d.t)) AS exited,
  (SELECT avg(held) FROM runs r WHERE r.as_of = d.as_of) AS mean_held_days
FROM dates d
