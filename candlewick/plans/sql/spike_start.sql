WITH {screen_base}, {pattern}
SELECT code, CAST(trigger AS INT) AS trigger, CAST(trigger - 2 AS INT) AS start FROM trig WHERE trigger IS NOT NULL
