WITH {screen_base},
stretches AS (
  SELECT code, day, close, list(CAST(close AS DOUBLE)) OVER last25 AS closes,
         lead(close, 5) OVER by_day AS later, lead(day) OVER by_day IS NULL AS latest
  FROM bars WHERE day <= DATE '2024-12-31'
  WINDOW by_day AS (PARTITION BY code ORDER BY day),
         last25 AS (PARTITION BY code ORDER BY day ROWS BETWEEN 24 PRECEDING AND CURRENT ROW)
),
shapes AS (
  SELECT *, list_transform(closes, lambda c: (c - list_avg(closes)) / list_stddev_pop(closes)) AS shape
  FROM stretches WHERE len(closes) = 25 AND list_min(closes) < list_max(closes)
),
pairs AS (
  SELECT q.code, m.code AS match_code, m.day AS match_end, round(list_distance(q.shape, m.shape), 6) AS distance,
         CAST(m.later AS DOUBLE) / nullif(CAST(m.close AS DOUBLE), 0) - 1 AS forward_return
  FROM shapes q JOIN shapes m ON m.code <> q.code
  WHERE q.latest AND q.code IN (SELECT code FROM passing) AND m.later IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY q.code, m.code ORDER BY distance, m.day DESC) = 1
)
SELECT code, row_number() OVER (PARTITION BY code ORDER BY distance, match_code) AS rank,
       match_code, match_end, distance, forward_return
FROM pairs QUALIFY rank <= 10
