-- The 20 movies with the most ratings rows.
WITH s AS (
  SELECT movie_id, count(*) AS rating_count, count(DISTINCT user_id) AS distinct_users, avg(rating) AS avg_rating
  FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id
)
SELECT row_number() OVER (ORDER BY rating_count DESC, movie_id) AS rank, movie_id, rating_count, distinct_users, avg_rating
FROM s ORDER BY rank LIMIT 20
