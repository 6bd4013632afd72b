-- One row per archive file and post id; of repeated keys the entry written last wins.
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
)
SELECT file_name, id, json_extract_string(post, '$.created_at') AS created_at,
       json_extract_string(post, '$.text') AS text,
       TRY_CAST(json_extract_string(post, '$.favorite_count') AS BIGINT) AS favorite_count,
       TRY_CAST(json_extract_string(post, '$.user.id') AS BIGINT) AS user_id,
       TRY_CAST(json_extract_string(post, '$.user.followers_count') AS BIGINT) AS followers
FROM last WHERE rn = 1
