-- Pearson correlation of each NASDAQ company's minute sentiment with the return 0..5 minutes later.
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
),
rows_ts AS (
  SELECT *, timezone('UTC', try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y')) AS ts
  FROM tweets WHERE text IS NOT NULL
),
named AS (
  SELECT e.entity, date_trunc('minute', r.ts) AS minute, r."user".followers_count AS followers,
         s.score
  FROM rows_ts r
  JOIN entities e ON regexp_matches(lower(r.text), e.pattern)
  JOIN scores s ON s.text = r.text
  WHERE r.ts IS NOT NULL
),
ok AS (
  SELECT seq, upper(symbol) AS symbol, json_extract(payload, '$."Time Series (1min)"') AS s
  FROM intraday_responses
  WHERE payload IS NOT NULL AND json_valid(payload)
    AND coalesce(try(json_type(payload, '$."Time Series (1min)"')), '') = 'OBJECT'
),
entries AS (SELECT seq, symbol, s, unnest(json_keys(s)) AS k FROM ok),
fields AS (
  SELECT seq, symbol, k, try_strptime(k, '%Y-%m-%d %H:%M:%S') AS local_ts,
         json_extract(s, '$."' || k || '"') AS b
  FROM entries
),
pulled AS (
  SELECT seq, symbol, timezone('UTC', timezone('America/New_York', local_ts)) AS ts,
         CAST(local_ts AS DATE) AS day,
         TRY_CAST(replace(json_extract_string(b, '$."1. open"'), ',', '') AS DECIMAL(18,4)) AS open,
         TRY_CAST(replace(json_extract_string(b, '$."2. high"'), ',', '') AS DECIMAL(18,4)) AS high,
         TRY_CAST(replace(json_extract_string(b, '$."3. low"'), ',', '') AS DECIMAL(18,4)) AS low,
         TRY_CAST(replace(json_extract_string(b, '$."4. close"'), ',', '') AS DECIMAL(18,4)) AS close,
         TRY_CAST(replace(json_extract_string(b, '$."5. volume"'), ',', '') AS BIGINT) AS volume
  FROM fields WHERE local_ts IS NOT NULL
),
files AS (
  SELECT upper(regexp_extract(path, '([^/]+)_dann$', 1)) AS symbol, content AS s FROM bar_day_files
),
store_entries AS (SELECT symbol, s, unnest(json_keys(s)) AS k FROM files),
store_fields AS (
  SELECT symbol, try_strptime(k, '%Y-%m-%d %H:%M:%S') AS local_ts, json_extract(s, '$."' || k || '"') AS b
  FROM store_entries
),
stored AS (
  SELECT symbol, timezone('UTC', timezone('America/New_York', local_ts)) AS ts,
         CAST(local_ts AS DATE) AS day,
         TRY_CAST(replace(json_extract_string(b, '$."1. open"'), ',', '') AS DECIMAL(18,4)) AS open,
         TRY_CAST(replace(json_extract_string(b, '$."2. high"'), ',', '') AS DECIMAL(18,4)) AS high,
         TRY_CAST(replace(json_extract_string(b, '$."3. low"'), ',', '') AS DECIMAL(18,4)) AS low,
         TRY_CAST(replace(json_extract_string(b, '$."4. close"'), ',', '') AS DECIMAL(18,4)) AS close,
         TRY_CAST(replace(json_extract_string(b, '$."5. volume"'), ',', '') AS BIGINT) AS volume
  FROM store_fields WHERE local_ts IS NOT NULL
),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY seq DESC) AS rn FROM pulled
),
series AS (
SELECT entity, CAST(minute AS DATE) AS day, minute, avg(followers * score) + 0.0 AS avg_net_sentiment
FROM named GROUP BY entity, minute
),
bars AS (
SELECT symbol, ts, day, open, high, low, close, volume FROM stored
UNION ALL
SELECT l.symbol, l.ts, l.day, l.open, l.high, l.low, l.close, l.volume FROM latest l
WHERE l.rn = 1 AND NOT EXISTS (SELECT 1 FROM stored s WHERE s.symbol = l.symbol AND s.ts = l.ts)
),
returns AS (
  SELECT c.symbol, c.ts, CAST(c.close AS DOUBLE) / CAST(p.close AS DOUBLE) - 1 AS r
  FROM bars c JOIN bars p ON p.symbol = c.symbol AND p.ts = c.ts - INTERVAL 1 MINUTE
  WHERE c.close IS NOT NULL AND p.close IS NOT NULL AND c.close <> 0 AND p.close <> 0
),
lags AS (SELECT range AS lag FROM range(0, 6)),
pairs AS (
  SELECT e.entity, e.symbol, l.lag, s.avg_net_sentiment AS s, r.r
  FROM entities e
  CROSS JOIN lags l
  JOIN series s ON s.entity = e.entity
  JOIN returns r ON r.symbol = upper(e.symbol) AND r.ts = s.minute + INTERVAL 1 MINUTE * l.lag
  WHERE e.exchange = 'NASDAQ' AND s.avg_net_sentiment IS NOT NULL
),
stats AS (
  SELECT entity, lag, count(*) AS n, covar_pop(s, r) AS cov, var_pop(s) AS vs, var_pop(r) AS vr
  FROM pairs GROUP BY entity, lag
)
SELECT e.entity, upper(e.symbol) AS symbol, CAST(l.lag AS INTEGER) AS lag, coalesce(st.n, 0) AS n,
       CASE WHEN st.n >= 3 AND st.vs > 0 AND st.vr > 0 THEN st.cov / sqrt(st.vs * st.vr) END AS correlation
FROM entities e CROSS JOIN lags l LEFT JOIN stats st ON st.entity = e.entity AND st.lag = l.lag
WHERE e.exchange = 'NASDAQ'
