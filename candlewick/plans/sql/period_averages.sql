WITH {screen_base}
SELECT code, CAST(rcs AS DOUBLE) / rn AS recent_close_mean, CAST(bcs AS DOUBLE) / bn AS baseline_close_mean,
       CAST(ras AS DOUBLE) / rn AS recent_amount_mean, CAST(bas AS DOUBLE) / bn AS baseline_amount_mean,
       rn AS recent_rows, bn AS baseline_rows
FROM sums WHERE rn > 0
