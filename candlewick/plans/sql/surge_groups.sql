WITH RECURSIVE {screen_base},
moves AS (
  SELECT code, day, CAST(close AS DOUBLE) / nullif(CAST(lag(close) OVER (PARTITION BY code ORDER BY day) AS DOUBLE), 0) - 1 AS move
  FROM per WHERE in_recent AND code IN (SELECT code FROM passing)
),
links AS (
  SELECT a.code, b.code AS other FROM moves a JOIN moves b ON a.day = b.day AND a.code <> b.code
  WHERE a.move IS NOT NULL AND b.move IS NOT NULL GROUP BY a.code, b.code
  HAVING count(*) >= 20 AND min(a.move) < max(a.move) AND min(b.move) < max(b.move)
     AND round(corr(a.move, b.move), 9) >= 0.8
),
reached AS (
  SELECT code, code AS other FROM passing
  UNION
  SELECT r.code, l.other FROM reached r JOIN links l ON l.code = r.other
)
SELECT code, min(other) AS group_code, count(*) AS members,
       (SELECT count(*) FROM links l WHERE l.code = r.code) AS links
FROM reached r GROUP BY code
