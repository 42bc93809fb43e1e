-- Type 0 tags: texts seen before 2020 numbered first, later texts appended.
WITH ex AS (
  SELECT row_number() OVER (ORDER BY tag) AS dim_tags_id, tag
  FROM (SELECT DISTINCT tags AS tag FROM tags WHERE tags IS NOT NULL AND created_at < TIMESTAMP '2020-01-01 00:00:00')
),
nw AS (SELECT DISTINCT tags AS tag FROM tags WHERE tags IS NOT NULL AND tags NOT IN (SELECT tag FROM ex))
SELECT dim_tags_id, tag FROM ex
UNION ALL
SELECT (SELECT coalesce(max(dim_tags_id), 0) FROM ex) + row_number() OVER (ORDER BY tag), tag FROM nw
