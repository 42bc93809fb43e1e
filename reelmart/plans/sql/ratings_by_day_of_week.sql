-- Rating count and mean by ISO weekday of the distinct ratings.
WITH kept AS (
  SELECT DISTINCT r.* FROM ratings r
  WHERE r.rated_at IS NOT NULL
    AND r.user_id IN (SELECT u.id FROM users u JOIN occupations o ON u.occupation_id = o.id)
)
SELECT CAST(isodow(rated_at) AS BIGINT) AS day_of_week, dayname(rated_at) AS day_string,
       count(*) AS rating_count, avg(rating) AS avg_rating
FROM kept GROUP BY 1, 2 ORDER BY 1
