SELECT CAST(strptime(trade_date, '%Y%m%d') AS DATE) AS day, count(DISTINCT landed_at) AS versions,
       max(landed_at) AS latest_landed_at
FROM raw_quotes
WHERE try_strptime(trade_date, '%Y%m%d') IS NOT NULL
  AND CAST(try_strptime(trade_date, '%Y%m%d') AS DATE) NOT IN (SELECT day FROM daily_bars)
GROUP BY 1
