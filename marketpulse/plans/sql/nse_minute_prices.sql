-- with: continue_quote_logs
, entries AS (
  SELECT path, upper(regexp_extract(path, '([^/]+)_dann$', 1)) AS symbol, content, unnest(json_keys(content)) AS key FROM nse_bar_day_files
),
typed AS (
  SELECT path, key, symbol, date_trunc('minute', timezone('UTC', timezone('Asia/Kolkata', try_strptime(key, '%Y-%m-%d %H:%M:%S')))) AS minute,
         TRY_CAST(replace(json_extract_string(content, '$."' || key || '"."4. close"'), ',', '') AS DECIMAL(18,4)) AS close
  FROM entries
),
bars AS (
  SELECT symbol, minute, CAST(close AS DOUBLE) AS bar
  FROM (SELECT * FROM typed QUALIFY row_number() OVER (PARTITION BY symbol, minute ORDER BY path DESC, key DESC) = 1) WHERE close IS NOT NULL
),
quotes AS (
  SELECT symbol, date_trunc('minute', ts) AS minute, CAST(close AS DOUBLE) AS quote FROM continue_quote_logs WHERE close IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, date_trunc('minute', ts) ORDER BY ts DESC) = 1
),
both_feeds AS (
  SELECT *, CAST(minute + INTERVAL 330 MINUTE AS DATE) AS day FROM quotes FULL JOIN bars USING (symbol, minute)
),
bases AS (SELECT symbol, day, median(quote / bar) AS basis FROM both_feeds WHERE quote <> 0 AND bar <> 0 GROUP BY ALL),
factors AS (SELECT symbol, day, CASE WHEN basis BETWEEN 0.9 AND 1.1 THEN 1 ELSE basis END AS f FROM bases)
SELECT symbol, minute, day, coalesce(quote, bar * coalesce(f, 1)) AS price,
       CASE WHEN quote IS NULL THEN 'bar' ELSE 'quote' END AS source, coalesce(f, 1) AS factor
FROM both_feeds LEFT JOIN factors USING (symbol, day)
