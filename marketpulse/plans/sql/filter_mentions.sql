-- Rows whose lower-cased text matches the pattern of entity vanta.
SELECT id, timezone('UTC', try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y')) AS ts, text, lang,
       favorite_count, "user".id AS user_id
FROM tweets
WHERE regexp_matches(lower(text), (SELECT pattern FROM entities WHERE entity = 'vanta'))
