-- Per post id, the fields of the delivery with the greatest msg_no.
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
  SELECT TRY_CAST(json_extract_string(body, '$.id') AS BIGINT) AS id, msg_no,
         json_extract_string(body, '$.created_at') AS created_at,
         json_extract_string(body, '$.text') AS text,
         TRY_CAST(json_extract_string(body, '$.favorite_count') AS BIGINT) AS favorite_count,
         TRY_CAST(json_extract_string(body, '$.user.followers_count') AS BIGINT) AS followers
  FROM kinds WHERE kind = 'status'
)
SELECT id, msg_no, created_at, text, favorite_count, followers
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY msg_no DESC) AS rn FROM posts) WHERE rn = 1
