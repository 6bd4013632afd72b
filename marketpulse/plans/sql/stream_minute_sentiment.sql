-- The per-entity minute series over every post delivery of the raw stream.
WITH m AS (
  SELECT msg_no, received_at, body,
         coalesce(body IS NOT NULL AND json_valid(body) AND try(json_type(body)) = 'OBJECT', false) AS is_obj
  FROM stream_messages
),
kinds AS (
  SELECT msg_no, received_at, body,
         CASE WHEN NOT is_obj THEN 'malformed'
              WHEN coalesce(try(json_type(body, '$.id')), 'NULL') <> 'NULL'
               AND coalesce(try(json_type(body, '$.created_at')), 'NULL') <> 'NULL' THEN 'status'
              WHEN len(try(json_keys(body))) = 1
               AND try(json_keys(body))[1] IN ('delete', 'limit', 'scrub_geo', 'warning')
                THEN try(json_keys(body))[1]
              ELSE 'unknown'
         END AS kind
  FROM m
),
stream_posts AS (
  SELECT timezone('UTC', try_strptime(json_extract_string(body, '$.created_at'), '%a %b %d %H:%M:%S %z %Y')) AS ts, json_extract_string(body, '$.text') AS text,
         TRY_CAST(json_extract_string(body, '$.user.followers_count') AS BIGINT) AS followers
  FROM kinds WHERE kind = 'status'
),
texts AS (SELECT DISTINCT text FROM stream_posts WHERE text IS NOT NULL),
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
),
named AS (
  SELECT e.entity, date_trunc('minute', p.ts) AS minute, p.followers * s.score AS net
  FROM stream_posts p
  JOIN entities e ON regexp_matches(lower(p.text), e.pattern)
  JOIN scores s ON s.text = p.text
  WHERE p.ts IS NOT NULL AND p.text IS NOT NULL
)
SELECT entity, CAST(minute AS DATE) AS day, minute, avg(net) + 0.0 AS avg_net_sentiment
FROM named GROUP BY entity, minute
