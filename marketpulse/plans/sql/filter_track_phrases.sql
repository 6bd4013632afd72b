-- Rows containing all words of some tracked phrase among their tokens.
WITH t AS (
  SELECT *, regexp_extract_all(lower(text), '[\p{L}\p{N}'']+') AS toks FROM tweets
)
SELECT id, timezone('UTC', try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y')) AS ts, text, lang,
       favorite_count, "user".id AS user_id
FROM t
WHERE list_has_all(toks, ['vanta']) OR list_has_all(toks, ['big', 'data'])
   OR list_has_all(toks, ['quillon', 'launch'])
