-- The exported CSV read back: every stored bar.
WITH files AS (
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
)
SELECT symbol, ts, open, high, low, close, volume FROM stored
