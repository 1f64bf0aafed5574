WITH st AS (SELECT day, CAST(count(*) AS INT) AS stored_count FROM trading_days
            WHERE day BETWEEN DATE '2024-01-02' AND DATE '2025-12-31' GROUP BY day),
fd AS (SELECT DISTINCT trade_date AS day FROM calendar_feed WHERE trade_date BETWEEN DATE '2024-01-02' AND DATE '2025-12-31'),
alld AS (SELECT day FROM st UNION SELECT day FROM fd)
SELECT a.day, fd.day IS NOT NULL AS in_feed, coalesce(st.stored_count, 0) AS stored_count
FROM alld a LEFT JOIN st USING (day) LEFT JOIN fd ON fd.day = a.day
WHERE NOT (fd.day IS NOT NULL AND coalesce(st.stored_count, 0) = 1)
