-- Rating to tag-key bridge: tags the rating's user gave the same movie.
WITH kept AS (
  SELECT DISTINCT r.* FROM ratings r
  WHERE r.rated_at IS NOT NULL
    AND r.user_id IN (SELECT u.id FROM users u JOIN occupations o ON u.occupation_id = o.id)
),
dim_tags AS (
  SELECT row_number() OVER (ORDER BY tags ASC NULLS LAST) AS dim_tags_id, tags
  FROM (SELECT DISTINCT tags FROM tags)
)
SELECT DISTINCT k.id AS fact_rating_id, dt.dim_tags_id
FROM kept k
JOIN tags t ON t.user_id = k.user_id AND t.movie_id = k.movie_id AND t.tags IS NOT NULL
JOIN dim_tags dt ON t.tags = dt.tags
