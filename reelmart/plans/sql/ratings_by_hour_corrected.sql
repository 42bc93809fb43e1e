-- Rating count per wall-clock hour, each distinct rating once.
WITH kept AS (
  SELECT DISTINCT r.* FROM ratings r
  WHERE r.rated_at IS NOT NULL
    AND r.user_id IN (SELECT u.id FROM users u JOIN occupations o ON u.occupation_id = o.id)
)
SELECT CAST(hour(rated_at) AS BIGINT) AS hour, count(*) AS rating_count
FROM kept GROUP BY 1 ORDER BY 1
