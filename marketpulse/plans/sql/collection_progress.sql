-- Page size and running distinct posts per search request; failed pages keep the count.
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
flags AS (
  SELECT page_id, search_id, request_no,
         CASE WHEN payload IS NULL OR NOT json_valid(payload) THEN 'malformed'
              WHEN coalesce(try(json_type(payload, '$.statuses')), '') <> 'ARRAY' THEN 'missing_field'
         END AS error,
         try(json_array_length(payload, '$.statuses')) AS n
  FROM search_pages
),
first_seen AS (
  SELECT search_id, id, min(request_no) AS request_no FROM posts WHERE id IS NOT NULL GROUP BY 1, 2
),
new_posts AS (SELECT search_id, request_no, count(*) AS c FROM first_seen GROUP BY 1, 2)
SELECT f.search_id, f.request_no, CAST(CASE WHEN f.error IS NULL THEN f.n END AS INTEGER) AS page_size,
       CAST(sum(coalesce(n2.c, 0)) OVER (PARTITION BY f.search_id ORDER BY f.request_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_distinct,
       f.error IS NOT NULL AS failed
FROM flags f LEFT JOIN new_posts n2 ON n2.search_id = f.search_id AND n2.request_no = f.request_no
