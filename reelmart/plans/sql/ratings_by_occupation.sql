-- Rating volume and mean by occupation name; unknown users and occupations as 'Unknown'.
WITH uo AS (SELECT DISTINCT id, occupation_id FROM users)
SELECT coalesce(o.name, 'Unknown') AS occupation, count(*) AS rating_count, avg(r.rating) AS avg_rating
FROM ratings r
LEFT JOIN uo ON r.user_id = uo.id
LEFT JOIN occupations o ON uo.occupation_id = o.id
GROUP BY 1
