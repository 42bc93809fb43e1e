-- Rating volume and mean before and after noon.
SELECT CASE WHEN hour(rated_at) < 12 THEN 'AM' ELSE 'PM' END AS am_pm, count(*) AS rating_count, avg(rating) AS avg_rating
FROM ratings WHERE rated_at IS NOT NULL GROUP BY 1
