WITH {screen_base}, {pattern}
SELECT code, CAST(trigger - 2 AS INT) AS start, peak, CAST(peak_pos AS INT) AS peak_pos FROM waves
