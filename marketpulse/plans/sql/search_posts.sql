-- Keyword search: all terms, English, created in [2026-03-09, 2026-03-14), at least 10 favourites.
WITH t AS (
  SELECT *, regexp_extract_all(lower(text), '[\p{L}\p{N}'']+') AS toks,
         timezone('UTC', try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y')) AS ts
  FROM tweets
)
SELECT id, ts, text, lang, favorite_count, "user".id AS user_id
FROM t
WHERE list_has_all(toks, ['vanta', 'earnings']) AND lang = 'en'
  AND CAST(ts AS DATE) >= DATE '2026-03-09' AND CAST(ts AS DATE) < DATE '2026-03-14'
  AND favorite_count >= 10
