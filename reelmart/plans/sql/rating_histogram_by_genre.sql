-- Distribution of rating values within each genre.
WITH mg AS (
  SELECT DISTINCT gm.movie_id, g.name AS genre
  FROM movie_genres gm JOIN genres g ON gm.genre_id = g.id WHERE gm.movie_id IS NOT NULL
),
h AS (
  SELECT mg.genre, r.rating, count(*) AS rating_count
  FROM ratings r JOIN mg ON r.movie_id = mg.movie_id
  WHERE r.rating IS NOT NULL GROUP BY 1, 2
)
SELECT genre, rating, rating_count, rating_count / sum(rating_count) OVER (PARTITION BY genre) AS share FROM h
