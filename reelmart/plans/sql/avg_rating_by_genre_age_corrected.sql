-- Mean rating by genre and age band, each rating once per genre of its movie.
WITH dim_users AS (
  SELECT u.id AS dim_user_id,
         CASE WHEN u.age < 18 THEN 'Under 18'
              WHEN u.age BETWEEN 18 AND 24 THEN '18-24'
              WHEN u.age BETWEEN 25 AND 34 THEN '25-34'
              WHEN u.age BETWEEN 35 AND 44 THEN '35-44'
              WHEN u.age BETWEEN 45 AND 54 THEN '45-54'
              WHEN u.age >= 55 THEN '55+'
              ELSE 'Unknown' END AS age_group
  FROM users u JOIN occupations o ON u.occupation_id = o.id
),
kept AS (
  SELECT DISTINCT r.* FROM ratings r
  WHERE r.rated_at IS NOT NULL AND r.user_id IN (SELECT dim_user_id FROM dim_users)
),
bands AS (SELECT DISTINCT dim_user_id, age_group FROM dim_users),
movie_genre AS (
  SELECT DISTINCT gm.movie_id, g.name AS genre
  FROM movie_genres gm JOIN genres g ON gm.genre_id = g.id
  WHERE gm.movie_id IS NOT NULL
)
SELECT mg.genre, ub.age_group, avg(k.rating) AS avg_rating
FROM kept k
JOIN bands ub ON k.user_id = ub.dim_user_id
JOIN movie_genre mg ON k.movie_id = mg.movie_id
GROUP BY mg.genre, ub.age_group
ORDER BY mg.genre, ub.age_group
