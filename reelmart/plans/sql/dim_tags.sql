-- Tag dimension: distinct exact texts numbered in code point order, NULL last.
SELECT row_number() OVER (ORDER BY tag ASC NULLS LAST) AS dim_tags_id, tag
FROM (SELECT DISTINCT tags AS tag FROM tags)
