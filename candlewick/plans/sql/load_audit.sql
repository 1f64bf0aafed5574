WITH {latest_quotes}, {asof_bars},
spine AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-12-23', DATE '2026-01-01', INTERVAL 1 DAY) t(d)),
rec AS (
  SELECT CAST(try_strptime(trade_date, '%Y%m%d') AS DATE) AS day, count(DISTINCT ts_code) AS n
  FROM raw_quotes GROUP BY 1
),
rej AS (
  SELECT CAST(try_strptime(trade_date, '%Y%m%d') AS DATE) AS day, count(*) AS n FROM latest
  WHERE NOT (ok AND regexp_full_match(trade_date, '[0-9]{8}') AND try_strptime(trade_date, '%Y%m%d') IS NOT NULL)
  GROUP BY 1
),
lod AS (SELECT day, count(*) AS n FROM adjusted GROUP BY day)
SELECT spine.day, spine.day IN (SELECT day FROM trading_days) AS is_trading_day,
       coalesce(rec.n, 0) AS received, coalesce(rej.n, 0) AS rejected, coalesce(lod.n, 0) AS loaded
FROM spine LEFT JOIN rec USING (day) LEFT JOIN rej USING (day) LEFT JOIN lod USING (day)
