WITH {latest_quotes},
checks AS (
  SELECT ts_code, trade_date, landed_at,
    NOT coalesce(regexp_full_match(trade_date, '[0-9]{8}') AND try_strptime(trade_date, '%Y%m%d') IS NOT NULL, false) AS b_td,
    NOT coalesce(regexp_full_match(trim(open),   '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) AS b_open,
    NOT coalesce(regexp_full_match(trim(high),   '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) AS b_high,
    NOT coalesce(regexp_full_match(trim(low),    '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) AS b_low,
    NOT coalesce(regexp_full_match(trim(close),  '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) AS b_close,
    NOT coalesce(regexp_full_match(trim(rate),   '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) AS b_rate,
    NOT coalesce(regexp_full_match(trim(volume), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) AS b_volume,
    NOT coalesce(regexp_full_match(trim(amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) AS b_amount
  FROM latest
)
SELECT ts_code, trade_date, landed_at,
       concat_ws(',', CASE WHEN b_td THEN 'trade_date' END, CASE WHEN b_open THEN 'open' END,
                 CASE WHEN b_high THEN 'high' END, CASE WHEN b_low THEN 'low' END,
                 CASE WHEN b_close THEN 'close' END, CASE WHEN b_rate THEN 'rate' END,
                 CASE WHEN b_volume THEN 'volume' END, CASE WHEN b_amount THEN 'amount' END) AS reason
FROM checks
WHERE b_td OR b_open OR b_high OR b_low OR b_close OR b_rate OR b_volume OR b_amount
