WITH {latest_quotes}
SELECT code, day, 'high_below_body' AS rule FROM staged WHERE high < open OR high < close
UNION ALL SELECT code, day, 'low_above_body' FROM staged WHERE low > open OR low > close
UNION ALL SELECT code, day, 'nonpositive_price' FROM staged WHERE open <= 0 OR high <= 0 OR low <= 0 OR close <= 0
UNION ALL SELECT code, day, 'negative_volume' FROM staged WHERE volume < 0 OR amount < 0
