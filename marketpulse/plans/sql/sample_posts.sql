-- Stable 10% sample: first 32 bits of md5('7:' || id) as a fraction below 0.1.
SELECT id, timezone('UTC', try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y')) AS ts, text, lang,
       favorite_count, "user".id AS user_id
FROM tweets
WHERE ('0x' || substr(md5('7:' || CAST(id AS VARCHAR)), 1, 8))::UBIGINT / 4294967296.0 < 0.1
