WITH {latest_quotes},
landings AS (SELECT DISTINCT source_file, landed_at FROM raw_quotes),
files AS (
  SELECT DISTINCT source_file FROM (
    SELECT source_file, landed_at,
           lead(landed_at) OVER (PARTITION BY source_file ORDER BY landed_at) AS next_landed_at
    FROM landings)
  WHERE CAST(next_landed_at AS DATE) = CAST(landed_at AS DATE)
),
per_version AS (
  SELECT * FROM v WHERE source_file IN (SELECT source_file FROM files)
  QUALIFY row_number() OVER (PARTITION BY ts_code, trade_date, landed_at
    ORDER BY ok DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
             close DESC NULLS LAST, pre_close DESC NULLS LAST, change DESC NULLS LAST,
             rate DESC NULLS LAST, volume DESC NULLS LAST, amount DESC NULLS LAST, source_file DESC) = 1
),
typed AS (
  SELECT ts_code, trade_date, landed_at,
    CASE WHEN regexp_full_match(trim(open), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(open) AS DECIMAL(18,4)) END AS open,
    CASE WHEN regexp_full_match(trim(high), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(high) AS DECIMAL(18,4)) END AS high,
    CASE WHEN regexp_full_match(trim(low), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(low) AS DECIMAL(18,4)) END AS low,
    CASE WHEN regexp_full_match(trim(close), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(close) AS DECIMAL(18,4)) END AS close,
    CASE WHEN regexp_full_match(trim(volume), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(volume) AS DECIMAL(20,2)) END AS volume,
    CASE WHEN regexp_full_match(trim(amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(amount) AS DECIMAL(25,3)) END AS amount
  FROM per_version
),
marked AS (
  SELECT *,
    lead(landed_at) OVER (PARTITION BY ts_code, trade_date ORDER BY landed_at) AS next_landed_at,
    last(open) OVER w AS f_open, last(high) OVER w AS f_high, last(low) OVER w AS f_low,
    last(close) OVER w AS f_close, last(volume) OVER w AS f_volume, last(amount) OVER w AS f_amount
  FROM typed
  WINDOW w AS (PARTITION BY ts_code, trade_date ORDER BY landed_at
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
early AS (SELECT * FROM marked WHERE CAST(next_landed_at AS DATE) = CAST(landed_at AS DATE)),
long AS (
  SELECT trade_date, landed_at, 'open' AS field, CAST(open AS DOUBLE) AS value, CAST(f_open AS DOUBLE) AS final, open = f_open AS same FROM early
  UNION ALL SELECT trade_date, landed_at, 'high', CAST(high AS DOUBLE), CAST(f_high AS DOUBLE), high = f_high FROM early
  UNION ALL SELECT trade_date, landed_at, 'low', CAST(low AS DOUBLE), CAST(f_low AS DOUBLE), low = f_low FROM early
  UNION ALL SELECT trade_date, landed_at, 'close', CAST(close AS DOUBLE), CAST(f_close AS DOUBLE), close = f_close FROM early
  UNION ALL SELECT trade_date, landed_at, 'volume', CAST(volume AS DOUBLE), CAST(f_volume AS DOUBLE), volume = f_volume FROM early
  UNION ALL SELECT trade_date, landed_at, 'amount', CAST(amount AS DOUBLE), CAST(f_amount AS DOUBLE), amount = f_amount FROM early
)
SELECT trade_date, landed_at, field,
  count(*) FILTER (WHERE value IS NOT NULL AND final IS NOT NULL) AS compared,
  count(*) FILTER (WHERE value IS NOT NULL AND final IS NOT NULL AND same) AS unchanged,
  avg(abs(value - final) / abs(final)) FILTER (WHERE value IS NOT NULL AND final IS NOT NULL AND final <> 0) AS mean_abs_rel_diff,
  max(abs(value - final) / abs(final)) FILTER (WHERE value IS NOT NULL AND final IS NOT NULL AND final <> 0) AS max_abs_rel_diff
FROM long GROUP BY trade_date, landed_at, field
