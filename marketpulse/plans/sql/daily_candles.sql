WITH bars AS (
  -- Stored bars plus the latest pulled bar of each minute not stored.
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
  )
  SELECT symbol, ts, day, open, high, low, close, volume FROM stored
  UNION ALL
  SELECT l.symbol, l.ts, l.day, l.open, l.high, l.low, l.close, l.volume FROM latest l
  WHERE l.rn = 1 AND NOT EXISTS (SELECT 1 FROM stored s WHERE s.symbol = l.symbol AND s.ts = l.ts)
)
SELECT symbol, day,
       arg_min(open, ts) FILTER (WHERE open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low,
       arg_max(close, ts) FILTER (WHERE close IS NOT NULL) AS close,
       CAST(sum(volume) AS BIGINT) AS volume,
       CASE WHEN sum(volume) FILTER (WHERE close IS NOT NULL) <> 0
            THEN sum(CAST(close AS DOUBLE) * volume) / sum(volume) FILTER (WHERE close IS NOT NULL) END AS vwap,
       count(*) AS minutes
FROM bars GROUP BY symbol, day
