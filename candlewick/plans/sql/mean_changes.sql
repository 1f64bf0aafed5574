WITH {screen_base}, {pattern}
SELECT code, day, CAST(pos AS INT) AS pos,
       CASE WHEN lag(sc) OVER w <> 0 THEN CAST(sc AS DOUBLE) / CAST(lag(sc) OVER w AS DOUBLE) - 1 END AS close_change,
       CASE WHEN lag(sv) OVER w <> 0 THEN CAST(sv AS DOUBLE) / CAST(lag(sv) OVER w AS DOUBLE) - 1 END AS volume_change
FROM m WINDOW w AS (PARTITION BY code ORDER BY day)
