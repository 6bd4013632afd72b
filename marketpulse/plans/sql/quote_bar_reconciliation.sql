-- with: quotes_to_minutes
, entries AS (
  SELECT path, upper(regexp_extract(path, '([^/]+)_dann$', 1)) AS symbol, content, unnest(json_keys(content)) AS key FROM nse_bar_day_files
),
bars AS (
  SELECT path, key, symbol, json_extract(content, '$."' || key || '"') AS bar,
         date_trunc('minute', timezone('UTC', timezone('Asia/Kolkata', try_strptime(key, '%Y-%m-%d %H:%M:%S')))) AS minute
  FROM entries
),
last_bars AS (
  SELECT symbol, minute, TRY_CAST(replace(json_extract_string(bar, '$."2. high"'), ',', '') AS DECIMAL(18,4)) AS high,
         TRY_CAST(replace(json_extract_string(bar, '$."3. low"'), ',', '') AS DECIMAL(18,4)) AS low,
         TRY_CAST(replace(json_extract_string(bar, '$."4. close"'), ',', '') AS DECIMAL(18,4)) AS close
  FROM bars QUALIFY row_number() OVER (PARTITION BY symbol, minute ORDER BY path DESC, key DESC) = 1
)
SELECT symbol, minute, q.day, q.last_price, low, high, close,
       CASE WHEN q.last_price + low + high IS NOT NULL THEN q.last_price NOT BETWEEN low AND high END AS disagrees
FROM quotes_to_minutes q JOIN last_bars USING (symbol, minute)
