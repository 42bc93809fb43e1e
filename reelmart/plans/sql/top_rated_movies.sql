-- The 20 best-rated movies with at least 50 non-NULL ratings and a movies row.
WITH s AS (
  SELECT movie_id, count(rating) AS rating_count, avg(rating) AS avg_rating
  FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id HAVING count(rating) >= 50
),
t AS (SELECT id, min(title) AS title FROM movies GROUP BY id)
SELECT row_number() OVER (ORDER BY s.avg_rating DESC, s.rating_count DESC, s.movie_id) AS rank,
       s.movie_id, t.title, s.rating_count, s.avg_rating
FROM s JOIN t ON s.movie_id = t.id
ORDER BY rank LIMIT 20
