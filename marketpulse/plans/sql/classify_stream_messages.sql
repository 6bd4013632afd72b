-- Kind of every raw stream message.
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
)
SELECT msg_no, received_at, kind FROM kinds
