-- Archive posts merged with search-page posts by id; the latest incoming copy wins.
WITH files AS (
  SELECT file_name, content FROM post_archives WHERE content IS NOT NULL AND json_valid(content)
),
entries AS (
  SELECT file_name,
         regexp_extract_all(content, '"((?:[^"\\]|\\.)*)"\s*:\s*(\{(?:[^{}"]|"(?:[^"\\]|\\.)*"|\{(?:[^{}"]|"(?:[^"\\]|\\.)*")*\})*\})', 1) AS keys,
         regexp_extract_all(content, '"((?:[^"\\]|\\.)*)"\s*:\s*(\{(?:[^{}"]|"(?:[^"\\]|\\.)*"|\{(?:[^{}"]|"(?:[^"\\]|\\.)*")*\})*\})', 2) AS posts
  FROM files
),
flat AS (
  SELECT file_name, generate_subscripts(keys, 1) AS pos, unnest(keys) AS k, unnest(posts) AS post
  FROM entries
),
typed AS (
  SELECT file_name, pos, TRY_CAST(k AS BIGINT) AS id, post FROM flat
),
last AS (
  SELECT *, row_number() OVER (PARTITION BY file_name, id ORDER BY pos DESC) AS rn
  FROM typed WHERE id IS NOT NULL
),
archived AS (
SELECT file_name, id, json_extract_string(post, '$.created_at') AS created_at,
       json_extract_string(post, '$.text') AS text,
       TRY_CAST(json_extract_string(post, '$.favorite_count') AS BIGINT) AS favorite_count,
       TRY_CAST(json_extract_string(post, '$.user.id') AS BIGINT) AS user_id,
       TRY_CAST(json_extract_string(post, '$.user.followers_count') AS BIGINT) AS followers
FROM last WHERE rn = 1
),
ok AS (
  SELECT page_id, search_id, request_no, try(CAST(json_extract(payload, '$.statuses') AS JSON[])) AS st
  FROM search_pages
  WHERE payload IS NOT NULL AND json_valid(payload)
    AND coalesce(try(json_type(payload, '$.statuses')), '') = 'ARRAY'
),
u AS (
  SELECT page_id, search_id, request_no, generate_subscripts(st, 1) - 1 AS position, unnest(st) AS p
  FROM ok
),
posts AS (
  SELECT page_id, search_id, request_no, CAST(position AS INTEGER) AS position,
         TRY_CAST(json_extract_string(p, '$.id') AS BIGINT) AS id,
         json_extract_string(p, '$.created_at') AS created_at,
         json_extract_string(p, '$.text') AS text,
         TRY_CAST(json_extract_string(p, '$.favorite_count') AS BIGINT) AS favorite_count,
         json_extract_string(p, '$.lang') AS lang,
         TRY_CAST(json_extract_string(p, '$.user.id') AS BIGINT) AS user_id,
         TRY_CAST(json_extract_string(p, '$.user.followers_count') AS BIGINT) AS followers
  FROM u
),
stored AS (
  SELECT id, favorite_count, text FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY file_name DESC) AS r FROM archived)
  WHERE r = 1
),
incoming AS (
  SELECT id, favorite_count, text FROM (
    SELECT p.*, row_number() OVER (PARTITION BY p.id ORDER BY s.fetched_at DESC, p.page_id DESC,
                                   p.position DESC) AS r
    FROM posts p JOIN search_pages s USING (page_id))
  WHERE r = 1
)
SELECT id, favorite_count, text, 'incoming' AS source FROM incoming
UNION ALL
SELECT id, favorite_count, text, 'stored' AS source FROM stored
WHERE id NOT IN (SELECT id FROM incoming WHERE id IS NOT NULL)
