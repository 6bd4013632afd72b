-- Observed minutes plus gaps of one or two minutes filled with the price before.
WITH marked AS (
  SELECT seq, symbol, html,
         instr(html, '<div id="responseDiv" style="display:none">') AS p,
         length('<div id="responseDiv" style="display:none">') AS marker_len
  FROM quote_pages
),
after AS (SELECT seq, symbol, CASE WHEN p > 0 THEN substr(html, p + marker_len) END AS rest FROM marked),
payloads AS (
  SELECT seq, symbol,
         nullif(trim(CASE WHEN instr(rest, '</div>') > 0 THEN substr(rest, 1, instr(rest, '</div>') - 1) END,
                     ' ' || chr(9) || chr(13) || chr(10)), '') AS payload
  FROM after
),
usable AS (
  SELECT seq, upper(symbol) AS symbol, json_extract_string(payload, '$.lastUpdateTime') AS t,
         json_extract(payload, '$.data[0]') AS d
  FROM payloads
  WHERE payload IS NOT NULL AND json_valid(payload)
    AND coalesce(try(json_type(payload, '$.data')), '') = 'ARRAY'
    AND try(json_array_length(payload, '$.data')) > 0
),
quotes AS (
  SELECT seq, symbol,
         timezone('UTC', timezone('Asia/Kolkata', try_strptime(t, '%d-%b-%Y %H:%M:%S'))) AS ts,
         CAST(try_strptime(t, '%d-%b-%Y %H:%M:%S') AS DATE) AS day,
         TRY_CAST(replace(json_extract_string(d, '$.open'), ',', '') AS DECIMAL(18,4)) AS day_open,
         TRY_CAST(replace(json_extract_string(d, '$.dayHigh'), ',', '') AS DECIMAL(18,4)) AS day_high,
         TRY_CAST(replace(json_extract_string(d, '$.dayLow'), ',', '') AS DECIMAL(18,4)) AS day_low,
         TRY_CAST(replace(json_extract_string(d, '$.lastPrice'), ',', '') AS DECIMAL(18,4)) AS last_price,
         TRY_CAST(replace(json_extract_string(d, '$.totalTradedVolume'), ',', '') AS BIGINT) AS day_volume
  FROM usable WHERE try_strptime(t, '%d-%b-%Y %H:%M:%S') IS NOT NULL
),
minutes AS (
  SELECT * FROM (
    SELECT *, date_trunc('minute', ts) AS minute,
           row_number() OVER (PARTITION BY symbol, date_trunc('minute', ts) ORDER BY ts DESC, seq DESC) AS rn
    FROM quotes
  ) WHERE rn = 1
),
neighbours AS (
  SELECT symbol, day, minute, last_price,
         lead(minute) OVER w AS next_minute, lead(last_price) OVER w AS next_price
  FROM minutes WINDOW w AS (PARTITION BY symbol, day ORDER BY minute)
),
gaps AS (
  SELECT *, CAST(epoch(next_minute - minute) / 60 AS INTEGER) - 1 AS n FROM neighbours
)
SELECT symbol, day, minute, last_price, false AS is_filled FROM minutes
UNION ALL
SELECT g.symbol, g.day, g.minute + INTERVAL 1 MINUTE * k.k AS minute, g.last_price AS last_price, true AS is_filled
FROM gaps g, LATERAL (SELECT unnest(range(1, g.n + 1)) AS k) k
WHERE g.n BETWEEN 1 AND 2
