-- Mean rating by calendar month, all years pooled, each distinct rating once.
WITH kept AS (
  SELECT DISTINCT r.* FROM ratings r
  WHERE r.rated_at IS NOT NULL
    AND r.user_id IN (SELECT u.id FROM users u JOIN occupations o ON u.occupation_id = o.id)
)
SELECT monthname(rated_at) AS month_string, avg(rating) AS avg_rating
FROM kept GROUP BY monthname(rated_at), month(rated_at) ORDER BY month(rated_at)
