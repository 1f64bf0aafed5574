WITH b AS (SELECT DISTINCT code, day FROM daily_bars),
spans AS (SELECT code, min(day) AS first_day, max(day) AS last_day, count(*) AS bars FROM b GROUP BY code),
td AS (SELECT DISTINCT day FROM trading_days)
SELECT s.code, s.first_day, s.last_day, s.bars,
       (SELECT count(*) FROM td WHERE td.day BETWEEN s.first_day AND s.last_day) AS trading_days,
       CAST(s.bars AS DOUBLE) / nullif((SELECT count(*) FROM td WHERE td.day BETWEEN s.first_day AND s.last_day), 0) AS coverage
FROM spans s
