WITH {screen_base}, {pattern}
SELECT code, day, CAST(pos AS INT) AS pos, CAST(sc AS DOUBLE) / 3 AS mean_close, CAST(sv AS DOUBLE) / 3 AS mean_volume FROM m
