WITH d AS (SELECT DISTINCT * FROM raw_quotes),
ver AS (
  SELECT source_file, landed_at, min(trade_date) AS trade_date, count(*) AS rows
  FROM d GROUP BY source_file, landed_at
),
marked AS (
  SELECT *, landed_at = max(landed_at) OVER (PARTITION BY source_file) AS is_latest FROM ver
)
SELECT source_file, landed_at,
       CAST(date_diff('day', CAST(try_strptime(trade_date, '%Y%m%d') AS DATE), CAST(landed_at AS DATE)) AS INT) AS days_late,
       rows, is_latest
FROM marked
WHERE CAST(landed_at AS DATE) > CAST(try_strptime(trade_date, '%Y%m%d') AS DATE)
