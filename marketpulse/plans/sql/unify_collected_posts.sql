-- with: keep_statuses, unnest_search_pages, parse_post_archives
, copies AS (
  SELECT id, created_at, text, favorite_count, "user".id AS user_id, "user".followers_count AS followers, 'lake' AS source, ingested_at AS seen_at
  FROM tweets
  UNION ALL
  SELECT k.id, k.created_at, json_extract_string(k.body, '$.text'), TRY_CAST(json_extract_string(k.body, '$.favorite_count') AS BIGINT),
         TRY_CAST(json_extract_string(k.body, '$.user.id') AS BIGINT), TRY_CAST(json_extract_string(k.body, '$.user.followers_count') AS BIGINT),
         'stream', m.received_at
  FROM keep_statuses k JOIN stream_messages m USING (msg_no)
  UNION ALL
  SELECT id, created_at, text, favorite_count, user_id, followers, 'search', fetched_at
  FROM unnest_search_pages JOIN (SELECT page_id, fetched_at FROM search_pages) USING (page_id)
  UNION ALL
  SELECT id, created_at, text, favorite_count, user_id, followers, 'archive', NULL FROM parse_post_archives
)
SELECT *, CAST(timezone('UTC', try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y')) AS DATE) AS day
FROM copies WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seen_at DESC NULLS LAST, favorite_count DESC NULLS LAST, followers DESC NULLS LAST,
  text DESC NULLS LAST, created_at DESC NULLS LAST, user_id DESC NULLS LAST, source DESC) = 1
