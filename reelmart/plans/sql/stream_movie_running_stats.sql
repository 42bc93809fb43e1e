-- Per movie: count and sum of non-NULL ratings, their mean, and the latest rating time.
SELECT movie_id, count(rating) AS rating_count, CAST(coalesce(sum(rating), 0) AS BIGINT) AS rating_sum,
       CASE WHEN count(rating) > 0 THEN sum(rating) / count(rating) END AS avg_rating,
       max(rated_at) AS last_rated_at
FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id
