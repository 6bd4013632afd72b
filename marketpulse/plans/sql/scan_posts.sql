-- with: stream_posts_to_lake
SELECT day_key, TRY_CAST(json_extract_string(body, '$.id') AS BIGINT) AS id, json_extract_string(body, '$.created_at') AS created_at,
       json_extract_string(body, '$.text') AS text, json_extract_string(body, '$.lang') AS lang,
       TRY_CAST(json_extract_string(body, '$.favorite_count') AS BIGINT) AS favorite_count,
       TRY_CAST(json_extract_string(body, '$.retweet_count') AS BIGINT) AS retweet_count,
       TRY_CAST(json_extract_string(body, '$.user.id') AS BIGINT) AS user_id,
       TRY_CAST(json_extract_string(body, '$.user.followers_count') AS BIGINT) AS followers,
       CASE WHEN json_array_length(body, '$.coordinates.coordinates') >= 2
            THEN TRY_CAST(json_extract_string(body, '$.coordinates.coordinates[0]') AS DOUBLE) END AS lon,
       CASE WHEN json_array_length(body, '$.coordinates.coordinates') >= 2
            THEN TRY_CAST(json_extract_string(body, '$.coordinates.coordinates[1]') AS DOUBLE) END AS lat
FROM stream_posts_to_lake
