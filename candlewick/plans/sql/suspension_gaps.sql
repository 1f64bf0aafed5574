WITH b AS (SELECT DISTINCT code, day FROM daily_bars),
m AS (
  SELECT day, row_number() OVER (ORDER BY day) AS m
  FROM (SELECT DISTINCT day FROM trading_days WHERE day IN (SELECT day FROM b))
),
cb AS (SELECT b.code, m.m FROM b JOIN m USING (day)),
span AS (SELECT code, min(day) AS lo, max(day) AS hi FROM b GROUP BY code),
missing AS (
  SELECT s.code, m.m, m.day FROM span s JOIN m ON m.day > s.lo AND m.day < s.hi
  WHERE NOT EXISTS (SELECT 1 FROM cb WHERE cb.code = s.code AND cb.m = m.m)
),
grp AS (SELECT *, m - row_number() OVER (PARTITION BY code ORDER BY m) AS g FROM missing)
SELECT code, min(day) AS gap_start, max(day) AS gap_end, count(*) AS days FROM grp GROUP BY code, g
