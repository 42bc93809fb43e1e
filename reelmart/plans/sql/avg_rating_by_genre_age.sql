-- Report 5 over the as-written fact: mean rating by genre and age band.
WITH dim_users AS (
  SELECT u.id AS dim_user_id,
         CASE WHEN u.age < 18 THEN 'Under 18'
              WHEN u.age BETWEEN 18 AND 24 THEN '18-24'
              WHEN u.age BETWEEN 25 AND 34 THEN '25-34'
              WHEN u.age BETWEEN 35 AND 44 THEN '35-44'
              WHEN u.age BETWEEN 45 AND 54 THEN '45-54'
              WHEN u.age >= 55 THEN '55+'
              ELSE 'Unknown' END AS age_group
  FROM users u JOIN occupations o ON u.occupation_id = o.id
),
dim_date AS (
  SELECT row_number() OVER (ORDER BY dt ASC NULLS LAST) AS dim_date_id, dt
  FROM (SELECT DISTINCT CAST(rated_at AS DATE) AS dt FROM ratings)
),
dim_time AS (
  SELECT row_number() OVER (ORDER BY tod ASC NULLS LAST) AS dim_time_id, tod
  FROM (SELECT DISTINCT epoch_us(rated_at) - epoch_us(date_trunc('day', rated_at)) AS tod FROM ratings)
),
dim_genres AS (
  SELECT row_number() OVER (ORDER BY name ASC NULLS LAST) AS dim_genres_id, name AS genre
  FROM (SELECT DISTINCT name FROM genres)
),
dim_tags AS (
  SELECT row_number() OVER (ORDER BY tags ASC NULLS LAST) AS dim_tags_id FROM (SELECT DISTINCT tags FROM tags)
),
fact AS (
  SELECT r.rating, du.dim_user_id, dg.dim_genres_id
  FROM ratings r
  JOIN dim_users du ON r.user_id = du.dim_user_id
  JOIN dim_date dd ON CAST(r.rated_at AS DATE) = dd.dt
  JOIN dim_time dti ON epoch_us(r.rated_at) - epoch_us(date_trunc('day', r.rated_at)) = dti.tod
  JOIN movie_genres gm ON r.movie_id = gm.movie_id
  JOIN dim_genres dg ON gm.genre_id = dg.dim_genres_id
  JOIN tags t ON r.id = t.movie_id
  JOIN dim_tags dt ON t.id = dt.dim_tags_id
)
SELECT dg.genre, du.age_group, avg(f.rating) AS avg_rating
FROM fact f
JOIN dim_users du ON f.dim_user_id = du.dim_user_id
JOIN dim_genres dg ON f.dim_genres_id = dg.dim_genres_id
GROUP BY dg.genre, du.age_group
ORDER BY dg.genre, du.age_group
