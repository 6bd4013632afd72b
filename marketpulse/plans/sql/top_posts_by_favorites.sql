-- Per keyword, the 100 most favourited distinct posts of its usable pages.
WITH ok AS (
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
best AS (
  SELECT s.keyword, p.id, max(p.favorite_count) AS favorite_count
  FROM posts p JOIN search_pages s USING (page_id)
  WHERE p.favorite_count IS NOT NULL GROUP BY 1, 2
),
ranked AS (
  SELECT keyword, row_number() OVER (PARTITION BY keyword ORDER BY favorite_count DESC, id ASC) AS rank,
         id, favorite_count
  FROM best
)
SELECT keyword, CAST(rank AS INTEGER) AS rank, id, favorite_count FROM ranked WHERE rank <= 100
