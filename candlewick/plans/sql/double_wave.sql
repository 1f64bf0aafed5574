WITH {screen_base}, {pattern}
SELECT code, CAST(trigger AS INT) AS trigger, peak, CAST(peak_pos AS INT) AS peak_pos, later_high,
       later_high > peak AND later_high < 1.2 * peak AS selected
FROM waves
