-- with: suggest_corrections, tag_entities
, near AS (
  SELECT word, entity, lower(entity) AS name FROM suggest_corrections JOIN entities ON abs(length(word) - length(entity)) <= 1
  WHERE word <> name AND (
    list_contains(list_transform(range(1, length(word) + 1), lambda i: substr(word, 1, i - 1) || substr(word, i + 1)), name)
    OR list_contains(list_transform(range(1, length(name) + 1), lambda i: substr(name, 1, i - 1) || substr(name, i + 1)), word)
    OR (length(word) = length(name) AND list_bool_or(list_transform(range(1, length(word) + 1), lambda i:
          substr(word, 1, i - 1) || substr(word, i + 1) = substr(name, 1, i - 1) || substr(name, i + 1)
          OR substr(word, 1, i - 1) || substr(word, i + 1, 1) || substr(word, i, 1) || substr(word, i + 2) = name))))
),
chunks AS (SELECT id, unnest(string_split_regex(text, '[ \t\n\x0b\f\r]+')) AS chunk FROM tweets),
words AS (
  SELECT DISTINCT id, lower(unnest(regexp_extract_all(chunk, '[\p{L}'']+'))) AS word FROM chunks
  WHERE chunk <> '' AND NOT regexp_matches(chunk, '^(http|@|#|\$)|\p{Nd}')
)
SELECT id, entity, word FROM words JOIN near USING (word) ANTI JOIN tag_entities USING (id, entity)
