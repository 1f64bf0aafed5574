WITH {screen_base}, {pattern}
SELECT code, CAST(peak_pos AS INT) AS peak_pos, later_high FROM waves
