WITH {screen_base}, {pattern}
SELECT code, day, CAST(pos AS INT) AS pos, price_rising, volume_rising FROM f
