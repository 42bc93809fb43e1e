-- Per-user activity profile.
SELECT user_id, count(*) AS rating_count, count(DISTINCT movie_id) AS distinct_movies, avg(rating) AS avg_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id
