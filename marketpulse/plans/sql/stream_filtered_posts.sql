-- Stream posts matching (tracked phrase OR followed author OR box) AND English.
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
posts AS (
  SELECT msg_no, TRY_CAST(json_extract_string(body, '$.id') AS BIGINT) AS id, timezone('UTC', try_strptime(json_extract_string(body, '$.created_at'), '%a %b %d %H:%M:%S %z %Y')) AS event_ts, body,
         regexp_extract_all(lower(json_extract_string(body, '$.text')), '[\p{L}\p{N}'']+') AS toks,
         TRY_CAST(json_extract_string(body, '$.user.id') AS BIGINT) AS user_id,
         try(CAST(json_extract(body, '$.coordinates.coordinates') AS DOUBLE[])) AS xy,
         json_extract_string(body, '$.lang') AS lang
  FROM kinds WHERE kind = 'status'
),
located AS (
  SELECT *, CASE WHEN len(xy) >= 2 THEN xy[1] END AS lon, CASE WHEN len(xy) >= 2 THEN xy[2] END AS lat
  FROM posts
)
SELECT msg_no, id, event_ts, body FROM located
WHERE event_ts IS NOT NULL AND coalesce(lang = 'en', false)
  AND (coalesce(list_has_all(toks, ['vanta']) OR list_has_all(toks, ['big', 'data'])
                OR list_has_all(toks, ['quillon', 'launch']), false)
       OR coalesce(user_id IN (1234567890, 3000000001, 3000000002), false)
       OR coalesce((lon BETWEEN -10 AND 30 AND lat BETWEEN 35 AND 60)
                   OR (lon BETWEEN 60 AND 100 AND lat BETWEEN 5 AND 35), false))
