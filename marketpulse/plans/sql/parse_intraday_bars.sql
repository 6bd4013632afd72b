-- Typed one-minute bars of every usable intraday response.
WITH ok AS (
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
)
SELECT * FROM pulled
