-- Rating volume, mean and distinct raters per calendar month over time.
SELECT CAST(year(rated_at) AS BIGINT) AS year, CAST(month(rated_at) AS BIGINT) AS month,
       count(*) AS rating_count, avg(rating) AS avg_rating, count(DISTINCT user_id) AS distinct_users
FROM ratings WHERE rated_at IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
