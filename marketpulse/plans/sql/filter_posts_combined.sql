-- (tracked phrase OR followed author OR point in a box) AND English.
WITH t AS (
  SELECT *, regexp_extract_all(lower(text), '[\p{L}\p{N}'']+') AS toks,
         CASE WHEN len(coordinates.coordinates) >= 2 THEN coordinates.coordinates[1] END AS lon,
         CASE WHEN len(coordinates.coordinates) >= 2 THEN coordinates.coordinates[2] END AS lat
  FROM tweets
)
SELECT id, timezone('UTC', try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y')) AS ts, text, lang,
       favorite_count, "user".id AS user_id
FROM t
WHERE coalesce(lang = 'en', false)
  AND (coalesce(list_has_all(toks, ['vanta']) OR list_has_all(toks, ['big', 'data'])
                OR list_has_all(toks, ['quillon', 'launch']), false)
       OR coalesce("user".id IN (1234567890, 3000000001, 3000000002), false)
       OR coalesce((lon BETWEEN -10 AND 30 AND lat BETWEEN 35 AND 60)
                   OR (lon BETWEEN 60 AND 100 AND lat BETWEEN 5 AND 35), false))
