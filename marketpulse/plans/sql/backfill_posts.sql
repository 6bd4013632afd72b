-- The 1000 latest distinct (id, ts) created before 2026-03-16 UTC.
WITH c AS (
  SELECT DISTINCT id, timezone('UTC', try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y')) AS ts
  FROM tweets
)
SELECT CAST(row_number() OVER (ORDER BY ts DESC, id DESC) AS INTEGER) AS rank, id, ts
FROM c WHERE ts < TIMESTAMP '2026-03-16 00:00:00'
ORDER BY ts DESC, id DESC LIMIT 1000
