WITH {latest_quotes},
q AS (
  SELECT s.day, s.code, s.close, TRY_CAST(trim(l.pre_close) AS DECIMAL(18,4)) AS pre_close
  FROM staged s JOIN latest l
    ON substr(l.ts_code, 1, 6) = s.code AND regexp_extract(l.ts_code, '[^.]*$') = s.exchange
   AND l.trade_date = strftime(s.day, '%Y%m%d')
),
st AS (SELECT DISTINCT code, valid_from, board, risk_warning FROM listing_status),
p AS (
  SELECT q.*, CASE WHEN board = 'BJ' THEN 0.30 WHEN board IN ('GROWTH', 'STAR') THEN 0.20
                   WHEN risk_warning THEN 0.05 ELSE 0.10 END AS share
  FROM q ASOF JOIN st ON q.code = st.code AND q.day >= st.valid_from
  WHERE pre_close > 0
),
m AS (
  SELECT *, 'up' AS side, round(pre_close * (1 + share), 2) AS limit_price FROM p
  UNION ALL
  SELECT *, 'down', round(pre_close * (1 - share), 2) FROM p
)
SELECT day, code, side, close, limit_price, close <> limit_price
FROM m WHERE CASE side WHEN 'up' THEN close >= limit_price ELSE close <= limit_price END
