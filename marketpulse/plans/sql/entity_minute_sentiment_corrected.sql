-- The per-entity minute series with each text scored after spelling correction.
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
),
parts AS (
  SELECT text, generate_subscripts(p, 1) AS i, unnest(p) AS part
  FROM (SELECT text, regexp_extract_all(text, '[ \t\n\x0b\f\r]+|[^ \t\n\x0b\f\r]+') AS p FROM texts)
),
split_parts AS (
  SELECT text, i, ok,
         CASE WHEN ok THEN regexp_extract_all(part, '[\p{L}'']+|[^\p{L}'']+') ELSE [part] END AS ps
  FROM (SELECT text, i, part,
               NOT regexp_matches(part, '^[ \t\n\x0b\f\r]')
               AND NOT regexp_matches(part, '^(http|@|#|\$)|\p{Nd}') AS ok
        FROM parts)
),
pieces AS (SELECT text, i, ok, generate_subscripts(ps, 1) AS j, unnest(ps) AS piece FROM split_parts),
marked AS (
  SELECT p.text, p.i, p.j, p.piece,
         p.ok AND regexp_full_match(p.piece, '[\p{L}'']+') AND lower(p.piece) NOT IN (SELECT cand FROM dict)
           AS unknown_word,
         b.cand AS rep
  FROM pieces p LEFT JOIN best b ON b.rn = 1 AND b.word = lower(p.piece)
),
rebuilt AS (
  SELECT text,
         bool_or(unknown_word AND rep IS NULL) AS missing,
         string_agg(CASE WHEN unknown_word AND rep IS NOT NULL THEN
                      CASE WHEN upper(left(piece, 1)) = left(piece, 1) AND lower(left(piece, 1)) <> left(piece, 1)
                           THEN upper(left(rep, 1)) || substr(rep, 2) ELSE rep END
                    ELSE piece END, '' ORDER BY i, j) AS out
  FROM marked GROUP BY text
),
fixed AS (
SELECT t.text, CASE WHEN r.text IS NULL OR r.missing THEN t.text ELSE r.out END AS corrected
FROM texts t LEFT JOIN rebuilt r ON r.text = t.text
),
s_texts AS (SELECT DISTINCT corrected AS text FROM fixed),
s_split AS (
  SELECT text, string_split_regex(regexp_replace(text, '([.!?])(\s)', '\1' || chr(1) || '\2', 'g'),
                                  '[\n\x01]') AS parts
  FROM s_texts
),
s_pieces AS (SELECT text, generate_subscripts(parts, 1) AS i, unnest(parts) AS piece FROM s_split),
s_sents AS (
  SELECT text, i, trim(piece, ' ' || chr(9) || chr(13) || chr(10)) AS sentence,
         regexp_extract_all(lower(piece), '[\p{L}\p{N}'']+') AS tokens
  FROM s_pieces
),
s_kept AS (
  SELECT text, CAST(row_number() OVER (PARTITION BY text ORDER BY i) - 1 AS INTEGER) AS sentence_no,
         sentence, tokens
  FROM s_sents WHERE len(tokens) > 0
),
s_toks AS (
  SELECT text, sentence_no, generate_subscripts(tokens, 1) AS j, unnest(tokens) AS token FROM s_kept
),
s_prevs AS (
  SELECT text, sentence_no, token,
         lag(token) OVER (PARTITION BY text, sentence_no ORDER BY j) AS prev
  FROM s_toks
),
s_classes AS (
  SELECT p.text, p.sentence_no,
         CAST(2 + least(2, greatest(-2, sum(coalesce(l.weight, 0)
              * CASE WHEN p.prev IN ('not', 'no', 'never') THEN -1 ELSE 1 END))) AS INTEGER)
           AS sentence_class
  FROM s_prevs p LEFT JOIN lexicon l ON l.word = p.token
  GROUP BY 1, 2
),
s_scores AS (
  SELECT t.text, avg(c.sentence_class - 2) AS score
  FROM s_texts t LEFT JOIN s_classes c ON c.text = t.text
  GROUP BY t.text
),
rows_ts AS (
  SELECT *, timezone('UTC', try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y')) AS ts
  FROM tweets WHERE text IS NOT NULL
),
named AS (
  SELECT e.entity, date_trunc('minute', r.ts) AS minute, r."user".followers_count AS followers, sc.score
  FROM rows_ts r
  JOIN entities e ON regexp_matches(lower(r.text), e.pattern)
  JOIN fixed f ON f.text = r.text
  JOIN s_scores sc ON sc.text = f.corrected
  WHERE r.ts IS NOT NULL
)
SELECT entity, CAST(minute AS DATE) AS day, minute, avg(followers * score) + 0.0 AS avg_net_sentiment
FROM named GROUP BY entity, minute
