-- Report 4 over the as-written fact: mean rating by calendar month, January first.
WITH dim_users AS (
  SELECT u.id AS dim_user_id FROM users u JOIN occupations o ON u.occupation_id = o.id
),
dim_date AS (
  SELECT row_number() OVER (ORDER BY dt ASC NULLS LAST) AS dim_date_id, dt,
         month(dt) AS month, monthname(dt) AS month_string
  FROM (SELECT DISTINCT CAST(rated_at AS DATE) AS dt FROM ratings)
),
dim_time AS (
  SELECT row_number() OVER (ORDER BY tod ASC NULLS LAST) AS dim_time_id, tod
  FROM (SELECT DISTINCT epoch_us(rated_at) - epoch_us(date_trunc('day', rated_at)) AS tod FROM ratings)
),
dim_genres AS (
  SELECT row_number() OVER (ORDER BY name ASC NULLS LAST) AS dim_genres_id FROM (SELECT DISTINCT name FROM genres)
),
dim_tags AS (
  SELECT row_number() OVER (ORDER BY tags ASC NULLS LAST) AS dim_tags_id FROM (SELECT DISTINCT tags FROM tags)
),
fact AS (
  SELECT r.rating, dd.dim_date_id
  FROM ratings r
  JOIN dim_users du ON r.user_id = du.dim_user_id
  JOIN dim_date dd ON CAST(r.rated_at AS DATE) = dd.dt
  JOIN dim_time dti ON epoch_us(r.rated_at) - epoch_us(date_trunc('day', r.rated_at)) = dti.tod
  JOIN movie_genres gm ON r.movie_id = gm.movie_id
  JOIN dim_genres dg ON gm.genre_id = dg.dim_genres_id
  JOIN tags t ON r.id = t.movie_id
  JOIN dim_tags dt ON t.id = dt.dim_tags_id
)
SELECT dd.month_string, avg(f.rating) AS avg_rating
FROM fact f JOIN dim_date dd ON f.dim_date_id = dd.dim_date_id
GROUP BY dd.month_string, dd.month
ORDER BY dd.month
