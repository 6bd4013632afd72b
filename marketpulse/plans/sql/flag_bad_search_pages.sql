-- malformed (not JSON), missing_field (no top-level statuses array) or NULL per page.
SELECT page_id,
       CASE WHEN payload IS NULL OR NOT json_valid(payload) THEN 'malformed'
            WHEN coalesce(try(json_type(payload, '$.statuses')), '') <> 'ARRAY' THEN 'missing_field'
       END AS error
FROM search_pages
