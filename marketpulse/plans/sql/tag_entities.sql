-- Distinct (post id, entity) pairs where the text names the entity.
SELECT DISTINCT t.id, e.entity
FROM tweets t JOIN entities e ON regexp_matches(lower(t.text), e.pattern)
