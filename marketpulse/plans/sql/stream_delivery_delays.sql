-- Deliveries, mean and largest delay and deliveries over an hour late, per UTC hour of arrival.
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
  SELECT received_at,
         try_strptime(json_extract_string(body, '$.created_at'), '%a %b %d %H:%M:%S %z %Y') AS created
  FROM kinds WHERE kind = 'status'
)
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', received_at))) AS hour, count(*) AS deliveries,
       avg(epoch_us(received_at) - epoch_us(created)) / 1000000.0 AS avg_delay_s,
       CAST(floor(max(epoch_us(received_at) - epoch_us(created)) / 1000000.0) AS BIGINT) AS max_delay_s,
       sum(CASE WHEN epoch_us(received_at) - epoch_us(created) > 3600000000 THEN 1 ELSE 0 END) AS late
FROM posts WHERE created IS NOT NULL
GROUP BY 1
