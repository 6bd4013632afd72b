-- Best dictionary word within one code-point edit of each distinct unknown word.
WITH texts AS (SELECT DISTINCT text FROM tweets WHERE text IS NOT NULL),
chunks AS (SELECT unnest(string_split_regex(text, '[ \t\n\x0b\f\r]+')) AS chunk FROM texts),
checked AS (
  SELECT chunk FROM chunks
  WHERE chunk <> '' AND NOT regexp_matches(chunk, '^(http|@|#|\$)|\p{Nd}')
),
words AS (
  SELECT DISTINCT lower(unnest(regexp_extract_all(chunk, '[\p{L}'']+'))) AS word FROM checked
),
dict AS (SELECT lower(word) AS cand, max(frequency) AS frequency FROM dictionary GROUP BY 1),
unknown AS (SELECT word FROM words WHERE word NOT IN (SELECT cand FROM dict)),
pairs AS (
  SELECT u.word, d.cand, d.frequency
  FROM unknown u JOIN dict d ON abs(length(u.word) - length(d.cand)) <= 1
),
close AS (
  SELECT word, cand, frequency FROM pairs
  WHERE (length(word) = length(cand) + 1 AND list_contains(
           list_transform(range(1, length(word) + 1), lambda i: substr(word, 1, i - 1) || substr(word, i + 1)), cand))
     OR (length(cand) = length(word) + 1 AND list_contains(
           list_transform(range(1, length(cand) + 1), lambda i: substr(cand, 1, i - 1) || substr(cand, i + 1)), word))
     OR (length(cand) = length(word) AND list_bool_or(
           list_transform(range(1, length(word) + 1),
             lambda i: substr(word, 1, i - 1) || substr(word, i + 1) = substr(cand, 1, i - 1) || substr(cand, i + 1))))
),
best AS (
  SELECT word, cand, row_number() OVER (PARTITION BY word ORDER BY frequency DESC, cand ASC) AS rn FROM close
)
SELECT u.word, b.cand AS replacement, CASE WHEN b.cand IS NOT NULL THEN 1 END AS distance
FROM unknown u LEFT JOIN best b ON b.word = u.word AND b.rn = 1
