-- Rating count by gender and genre, each rating once per genre of its movie.
WITH dim_users AS (
  SELECT u.id AS dim_user_id, u.gender FROM users u JOIN occupations o ON u.occupation_id = o.id
),
kept AS (
  SELECT DISTINCT r.* FROM ratings r
  WHERE r.rated_at IS NOT NULL AND r.user_id IN (SELECT dim_user_id FROM dim_users)
),
genders AS (SELECT DISTINCT dim_user_id, gender FROM dim_users),
movie_genre AS (
  SELECT DISTINCT gm.movie_id, g.name AS genre
  FROM movie_genres gm JOIN genres g ON gm.genre_id = g.id
  WHERE gm.movie_id IS NOT NULL
)
SELECT ug.gender, mg.genre, count(*) AS rating_count
FROM kept k
JOIN genders ug ON k.user_id = ug.dim_user_id
JOIN movie_genre mg ON k.movie_id = mg.movie_id
GROUP BY ug.gender, mg.genre
ORDER BY ug.gender ASC NULLS LAST, rating_count DESC, mg.genre ASC
