-- Lexicon class 0..4 of each sentence of each distinct text.
WITH texts AS (SELECT DISTINCT text FROM tweets WHERE text IS NOT NULL),
split AS (
  SELECT text, string_split_regex(regexp_replace(text, '([.!?])(\s)', '\1' || chr(1) || '\2', 'g'),
                                  '[\n\x01]') AS parts
  FROM texts
),
pieces AS (SELECT text, generate_subscripts(parts, 1) AS i, unnest(parts) AS piece FROM split),
sents AS (
  SELECT text, i, trim(piece, ' ' || chr(9) || chr(13) || chr(10)) AS sentence,
         regexp_extract_all(lower(piece), '[\p{L}\p{N}'']+') AS tokens
  FROM pieces
),
kept AS (
  SELECT text, CAST(row_number() OVER (PARTITION BY text ORDER BY i) - 1 AS INTEGER) AS sentence_no,
         sentence, tokens
  FROM sents WHERE len(tokens) > 0
),
toks AS (
  SELECT text, sentence_no, generate_subscripts(tokens, 1) AS j, unnest(tokens) AS token FROM kept
),
prevs AS (
  SELECT text, sentence_no, token,
         lag(token) OVER (PARTITION BY text, sentence_no ORDER BY j) AS prev
  FROM toks
),
classes AS (
  SELECT p.text, p.sentence_no,
         CAST(2 + least(2, greatest(-2, sum(coalesce(l.weight, 0)
              * CASE WHEN p.prev IN ('not', 'no', 'never') THEN -1 ELSE 1 END))) AS INTEGER)
           AS sentence_class
  FROM prevs p LEFT JOIN lexicon l ON l.word = p.token
  GROUP BY 1, 2
),
scores AS (
  SELECT t.text, avg(c.sentence_class - 2) AS score
  FROM texts t LEFT JOIN classes c ON c.text = t.text
  GROUP BY t.text
)
SELECT text, sentence_no, sentence_class FROM classes
