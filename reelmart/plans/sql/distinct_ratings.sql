-- Distinct ratings rows with their number of copies.
SELECT id, user_id, movie_id, rating, rated_at, count(*) AS copies FROM ratings GROUP BY ALL
