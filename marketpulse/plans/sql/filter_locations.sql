-- Rows whose point lies in one of two lon/lat boxes, edges included.
WITH t AS (
  SELECT *,
         CASE WHEN len(coordinates.coordinates) >= 2 THEN coordinates.coordinates[1] END AS lon,
         CASE WHEN len(coordinates.coordinates) >= 2 THEN coordinates.coordinates[2] END AS lat
  FROM tweets
)
SELECT id, timezone('UTC', try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y')) AS ts, text, lang,
       favorite_count, "user".id AS user_id
FROM t
WHERE (lon BETWEEN -10 AND 30 AND lat BETWEEN 35 AND 60)
   OR (lon BETWEEN 60 AND 100 AND lat BETWEEN 5 AND 35)
