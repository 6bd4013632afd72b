-- One row per ticker and time, from the latest dump.
WITH dumps AS (
  SELECT upper(file_name) AS symbol, string_split(replace(content, '}{', '}' || chr(1) || '{'), chr(1)) AS parts
  FROM quote_logs
),
each_dump AS (SELECT symbol, generate_subscripts(parts, 1) - 1 AS seq, unnest(parts) AS dump FROM dumps),
as_json AS (SELECT symbol, seq, replace(dump, '''', '"') AS js FROM each_dump),
entries AS (SELECT symbol, seq, js, unnest(json_keys(js)) AS k FROM as_json WHERE json_valid(js)),
logged AS (
  SELECT symbol, CAST(seq AS BIGINT) AS seq,
         timezone('UTC', timezone('Asia/Kolkata', try_strptime(k, '%d-%b-%Y %H:%M:%S'))) AS ts,
         CAST(try_strptime(k, '%d-%b-%Y %H:%M:%S') AS DATE) AS day,
         TRY_CAST(replace(json_extract_string(js, '$."' || k || '"."1. open"'), ',', '') AS DECIMAL(18,4)) AS open,
         TRY_CAST(replace(json_extract_string(js, '$."' || k || '"."2. high"'), ',', '') AS DECIMAL(18,4)) AS high,
         TRY_CAST(replace(json_extract_string(js, '$."' || k || '"."3. low"'), ',', '') AS DECIMAL(18,4)) AS low,
         TRY_CAST(replace(json_extract_string(js, '$."' || k || '"."4. close"'), ',', '') AS DECIMAL(18,4)) AS close,
         TRY_CAST(replace(json_extract_string(js, '$."' || k || '"."5. volume"'), ',', '') AS BIGINT) AS volume
  FROM entries WHERE try_strptime(k, '%d-%b-%Y %H:%M:%S') IS NOT NULL
)
SELECT symbol, ts, day, open, high, low, close, volume, seq
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY seq DESC) AS rn FROM logged)
WHERE rn = 1
