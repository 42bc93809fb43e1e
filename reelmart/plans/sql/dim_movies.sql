-- Movie dimension: distinct (id, title, release_year) with the movie's mean rating.
WITH m AS (SELECT DISTINCT id, title, release_year FROM movies),
     r AS (SELECT movie_id, avg(rating) AS avg_rating FROM ratings GROUP BY movie_id)
SELECT m.id AS dim_movie_id, m.title, m.release_year, r.avg_rating
FROM m LEFT JOIN r ON m.id = r.movie_id
