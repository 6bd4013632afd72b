-- Typed post columns of every lake row.
WITH t AS (
  SELECT *, timezone('UTC', try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y')) AS ts FROM tweets
)
SELECT id, ts, date_trunc('minute', ts) AS minute, CAST(ts AS DATE) AS day, text,
       lower(text) AS main_text, "user".followers_count AS followers, "user".id AS user_id,
       lang, favorite_count,
       CASE WHEN len(coordinates.coordinates) >= 2 THEN coordinates.coordinates[1] END AS lon,
       CASE WHEN len(coordinates.coordinates) >= 2 THEN coordinates.coordinates[2] END AS lat
FROM t
