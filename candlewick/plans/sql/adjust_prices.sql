WITH {latest_quotes},
f AS (SELECT DISTINCT code, factor FROM stock_factors)
SELECT s.day, s.code, CAST(round(s.open * f.factor, 4) AS DECIMAL(18,4)) AS open,
       CAST(round(s.close * f.factor, 4) AS DECIMAL(18,4)) AS close, s.volume, s.amount,
       CAST(round(s.high * f.factor, 4) AS DECIMAL(18,4)) AS high,
       CAST(round(s.low * f.factor, 4) AS DECIMAL(18,4)) AS low, s.rate, s.load_date
FROM staged s JOIN f USING (code) WHERE s.day = DATE '2025-01-06'
