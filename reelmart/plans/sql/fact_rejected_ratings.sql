-- Distinct ratings the corrected fact cannot take, with the reason.
WITH d AS (SELECT DISTINCT * FROM ratings),
     known AS (SELECT DISTINCT u.id FROM users u JOIN occupations o ON u.occupation_id = o.id)
SELECT d.id, d.user_id, d.movie_id, d.rating, d.rated_at,
       CASE WHEN d.rated_at IS NULL THEN 'rated_at_null' ELSE 'user_not_in_dim_users' END AS reason
FROM d
WHERE d.rated_at IS NULL OR d.user_id IS NULL OR d.user_id NOT IN (SELECT id FROM known)
