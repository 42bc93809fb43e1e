-- Dense rank of movies with 50+ ratings by mean rating within each genre.
WITH s AS (
  SELECT movie_id, count(rating) AS rating_count, avg(rating) AS avg_rating
  FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id HAVING count(rating) >= 50
),
mg AS (
  SELECT DISTINCT gm.movie_id, g.name AS genre
  FROM movie_genres gm JOIN genres g ON gm.genre_id = g.id WHERE gm.movie_id IS NOT NULL
)
SELECT mg.genre, s.movie_id, s.rating_count, s.avg_rating,
       dense_rank() OVER (PARTITION BY mg.genre ORDER BY s.avg_rating DESC) AS rank
FROM s JOIN mg ON s.movie_id = mg.movie_id
