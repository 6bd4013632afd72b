-- with: classify_stream_messages, project_posts
, notices AS (SELECT kind, body FROM classify_stream_messages JOIN stream_messages USING (msg_no) WHERE kind IN ('delete', 'scrub_geo')),
deleted AS (SELECT TRY_CAST(json_extract_string(body, '$.delete.status.id') AS BIGINT) AS id FROM notices WHERE kind = 'delete'),
withdrawn AS (
  SELECT TRY_CAST(json_extract_string(body, '$.scrub_geo.user_id') AS BIGINT) AS user_id,
         TRY_CAST(json_extract_string(body, '$.scrub_geo.up_to_status_id') AS BIGINT) AS up_to
  FROM notices WHERE kind = 'scrub_geo'
),
marked AS (
  SELECT *, "user".id AS user_id, EXISTS (SELECT 1 FROM withdrawn w WHERE w.user_id = t."user".id AND t.id <= w.up_to) AS hidden
  FROM tweets t WHERE NOT EXISTS (SELECT 1 FROM deleted d WHERE d.id = t.id)
)
SELECT id, user_id, text, day_key, hidden AND coordinates IS NOT NULL AS geo_removed,
       CASE WHEN NOT hidden AND len(coordinates.coordinates) >= 2 THEN coordinates.coordinates[1] END AS lon,
       CASE WHEN NOT hidden AND len(coordinates.coordinates) >= 2 THEN coordinates.coordinates[2] END AS lat
FROM marked
