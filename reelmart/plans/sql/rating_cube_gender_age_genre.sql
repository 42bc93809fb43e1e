-- Every grouping set of gender, age band and genre over the distinct kept ratings.
WITH dim_users AS (
  SELECT u.id AS dim_user_id, u.gender,
         CASE WHEN u.age < 18 THEN 'Under 18'
              WHEN u.age BETWEEN 18 AND 24 THEN '18-24'
              WHEN u.age BETWEEN 25 AND 34 THEN '25-34'
              WHEN u.age BETWEEN 35 AND 44 THEN '35-44'
              WHEN u.age BETWEEN 45 AND 54 THEN '45-54'
              WHEN u.age >= 55 THEN '55+'
              ELSE 'Unknown' END AS age_group
  FROM users u JOIN occupations o ON u.occupation_id = o.id
),
kept AS (
  SELECT DISTINCT r.* FROM ratings r
  WHERE r.rated_at IS NOT NULL AND r.user_id IN (SELECT dim_user_id FROM dim_users)
),
attrs AS (SELECT DISTINCT dim_user_id, gender, age_group FROM dim_users),
mg AS (
  SELECT DISTINCT gm.movie_id, g.name AS genre
  FROM movie_genres gm JOIN genres g ON gm.genre_id = g.id WHERE gm.movie_id IS NOT NULL
),
base AS (
  SELECT k.*, a.gender, a.age_group, mg.genre
  FROM kept k JOIN attrs a ON k.user_id = a.dim_user_id JOIN mg ON k.movie_id = mg.movie_id
),
sets AS (
  SELECT DISTINCT 0 AS rolled_up, gender, age_group, genre, id, user_id, movie_id, rating, rated_at FROM base
  UNION ALL SELECT DISTINCT 1, gender, age_group, NULL, id, user_id, movie_id, rating, rated_at FROM base
  UNION ALL SELECT DISTINCT 2, gender, NULL, genre, id, user_id, movie_id, rating, rated_at FROM base
  UNION ALL SELECT DISTINCT 3, gender, NULL, NULL, id, user_id, movie_id, rating, rated_at FROM base
  UNION ALL SELECT DISTINCT 4, NULL, age_group, genre, id, user_id, movie_id, rating, rated_at FROM base
  UNION ALL SELECT DISTINCT 5, NULL, age_group, NULL, id, user_id, movie_id, rating, rated_at FROM base
  UNION ALL SELECT DISTINCT 6, NULL, NULL, genre, id, user_id, movie_id, rating, rated_at FROM base
  UNION ALL SELECT DISTINCT 7, NULL, NULL, NULL, id, user_id, movie_id, rating, rated_at FROM base
)
SELECT gender, age_group, genre, CAST(rolled_up AS BIGINT) AS rolled_up,
       count(*) AS rating_count, avg(rating) AS avg_rating
FROM sets GROUP BY gender, age_group, genre, rolled_up
