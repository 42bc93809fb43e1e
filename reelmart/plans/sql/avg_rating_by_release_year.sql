-- Report 2: mean of per-movie means by release year text.
WITH m AS (SELECT DISTINCT id, title, release_year FROM movies),
     r AS (SELECT movie_id, avg(rating) AS avg_rating FROM ratings GROUP BY movie_id),
     dim_movies AS (SELECT m.release_year, r.avg_rating FROM m LEFT JOIN r ON m.id = r.movie_id)
SELECT release_year, avg(avg_rating) AS avg_rating
FROM dim_movies
GROUP BY release_year
ORDER BY release_year ASC NULLS LAST
