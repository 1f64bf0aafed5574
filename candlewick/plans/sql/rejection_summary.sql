WITH {latest_quotes},
checks AS (
  SELECT trade_date,
    NOT coalesce(regexp_full_match(trade_date, '[0-9]{8}') AND try_strptime(trade_date, '%Y%m%d') IS NOT NULL, false) AS b_trade_date,
    NOT coalesce(regexp_full_match(trim(open),   '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) AS b_open,
    NOT coalesce(regexp_full_match(trim(high),   '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) AS b_high,
    NOT coalesce(regexp_full_match(trim(low),    '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) AS b_low,
    NOT coalesce(regexp_full_match(trim(close),  '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) AS b_close,
    NOT coalesce(regexp_full_match(trim(rate),   '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) AS b_rate,
    NOT coalesce(regexp_full_match(trim(volume), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) AS b_volume,
    NOT coalesce(regexp_full_match(trim(amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) AS b_amount
  FROM latest
),
fields AS (
  UNPIVOT checks ON b_trade_date, b_open, b_high, b_low, b_close, b_rate, b_volume, b_amount
  INTO NAME field VALUE failed
)
SELECT trade_date, substr(field, 3) AS field, count(*) AS rejected
FROM fields WHERE failed GROUP BY trade_date, substr(field, 3)
