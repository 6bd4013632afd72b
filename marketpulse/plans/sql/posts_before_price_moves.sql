-- with: minute_price_returns, project_posts
, ranked AS (
  SELECT e.entity, r.ts AS minute, CAST(timezone('America/New_York', timezone('UTC', r.ts)) AS DATE) AS day, r.r AS price_return
  FROM minute_price_returns r JOIN entities e ON upper(e.symbol) = r.symbol AND e.exchange = 'NASDAQ' WHERE r.r <> 0
),
moves AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY entity, day ORDER BY abs(price_return) DESC, minute) AS INTEGER) AS move_rank FROM ranked
),
naming AS (
  SELECT e.entity, p.id, p.ts, p.text, p.followers
  FROM project_posts p JOIN entities e ON regexp_matches(p.main_text, e.pattern)
)
SELECT m.entity, m.minute, n.id, n.text, m.day, m.move_rank, m.price_return, max(n.followers) AS followers
FROM moves m JOIN naming n ON n.entity = m.entity AND n.ts >= m.minute - INTERVAL 10 MINUTE AND n.ts < m.minute
WHERE m.move_rank <= 5 GROUP BY ALL
