-- Each user's most-rated genre, ties to the lowest genre name.
WITH mg AS (
  SELECT DISTINCT gm.movie_id, g.name AS genre
  FROM movie_genres gm JOIN genres g ON gm.genre_id = g.id WHERE gm.movie_id IS NOT NULL
),
c AS (
  SELECT r.user_id, mg.genre, count(*) AS rating_count
  FROM ratings r JOIN mg ON r.movie_id = mg.movie_id
  WHERE r.user_id IS NOT NULL GROUP BY 1, 2
)
SELECT user_id, genre, rating_count
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating_count DESC, genre) AS rn FROM c)
WHERE rn = 1
