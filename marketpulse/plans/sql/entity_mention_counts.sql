-- Naming rows, distinct posts and distinct authors per entity and UTC day.
WITH t AS (
  SELECT *, timezone('UTC', try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y')) AS ts FROM tweets
)
SELECT e.entity, CAST(t.ts AS DATE) AS day, count(*) AS mentions, count(DISTINCT t.id) AS posts,
       count(DISTINCT t."user".id) AS authors
FROM t JOIN entities e ON regexp_matches(lower(t.text), e.pattern)
WHERE t.ts IS NOT NULL
GROUP BY 1, 2
