-- Women's minus men's mean rating per genre, over users with one F/M gender.
WITH ug AS (
  SELECT id AS user_id, min(gender) AS gender FROM users GROUP BY id
  HAVING count(DISTINCT gender) = 1 AND min(gender) IN ('F', 'M')
),
mg AS (
  SELECT DISTINCT gm.movie_id, g.name AS genre
  FROM movie_genres gm JOIN genres g ON gm.genre_id = g.id WHERE gm.movie_id IS NOT NULL
),
x AS (
  SELECT mg.genre, ug.gender, r.rating
  FROM ratings r JOIN ug ON r.user_id = ug.user_id JOIN mg ON r.movie_id = mg.movie_id
  WHERE r.rating IS NOT NULL
)
SELECT genre,
       avg(rating) FILTER (WHERE gender = 'F') AS avg_f,
       avg(rating) FILTER (WHERE gender = 'M') AS avg_m,
       avg(rating) FILTER (WHERE gender = 'F') - avg(rating) FILTER (WHERE gender = 'M') AS gap,
       count(*) FILTER (WHERE gender = 'F') AS count_f,
       count(*) FILTER (WHERE gender = 'M') AS count_m
FROM x GROUP BY genre
