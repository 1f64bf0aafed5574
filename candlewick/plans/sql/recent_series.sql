WITH {screen_base}
SELECT code, day, CAST(row_number() OVER (PARTITION BY code ORDER BY day) - 1 AS INT) AS pos, close, volume, amount
FROM per WHERE in_recent
