-- Rating volume and mean per (release year, genre) of the rated movie.
WITH mg AS (
  SELECT DISTINCT gm.movie_id, g.name AS genre
  FROM movie_genres gm JOIN genres g ON gm.genre_id = g.id WHERE gm.movie_id IS NOT NULL
),
y AS (SELECT DISTINCT id AS movie_id, release_year FROM movies WHERE release_year IS NOT NULL),
p AS (SELECT y.movie_id, y.release_year, mg.genre FROM y JOIN mg ON y.movie_id = mg.movie_id)
SELECT p.release_year, p.genre, count(*) AS rating_count, avg(r.rating) AS avg_rating
FROM ratings r JOIN p ON r.movie_id = p.movie_id
GROUP BY 1, 2
