-- The most recently landed copy of each post.
WITH r AS (
  SELECT id, ingested_at, favorite_count, retweet_count, "user".followers_count AS followers,
         row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC, favorite_count DESC NULLS LAST,
                            retweet_count DESC NULLS LAST, followers DESC NULLS LAST) AS rn
  FROM tweets
)
SELECT id, ingested_at, favorite_count, retweet_count, followers FROM r WHERE rn = 1
