-- Rows by the followed authors.
SELECT id, timezone('UTC', try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y')) AS ts, text, lang,
       favorite_count, "user".id AS user_id
FROM tweets
WHERE "user".id IN (1234567890, 3000000001, 3000000002)
